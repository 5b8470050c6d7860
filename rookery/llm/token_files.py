"""Token ids of all documents in compressed files, in the order of their keys.

Documents are sorted by key, tokenized and written in groups of whole
documents. A group is one row of a Parquet table, so any file system that
Spark writes to can hold it and a repeated task replaces its own output. Its
``ids`` hold the ids of its documents, one after the other, as blocks that
:mod:`rookery.llm.id_coder` compressed. ``keys`` and ``sizes`` list the
documents and how many ids each has. ``part`` and ``before`` place the group:
the number of the task that wrote it and the ids that this task wrote earlier.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm import id_coder
from rookery.llm.batches import map_columns
from rookery.llm.vocabulary import slices

#: A group is closed once it holds this many ids. Longer documents have a group of their own.
GROUP_IDS = id_coder.SIDE_BY_SIDE * id_coder.BLOCK_IDS
#: How many words are remembered, and how many bytes one may have: text without spaces is one long word.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 1 << 20, 64

#: Bytes that never begin white space. Some that begin other characters too are left out.
_NO_BLANK = np.array([b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])

_MARKS = ".,;:!?"
_IS_MARK = np.array([chr(b) in _MARKS for b in range(256)])
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Latin letters. With or without a space before them, a tokenizer that cuts into words leaves them whole.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the words of the texts between ``ends`` start in ``data``, and its end.

    A word keeps the space before it. Runs of blanks are single tokens, so texts
    are cut before a space only where no other blank follows. They are also cut
    between a letter and a mark that ends a clause.
    """
    starts = np.zeros(len(data) + 1, bool)
    # A space that ends a text belongs to the blanks before it.
    spaces = np.flatnonzero(data[:-1] == 32)
    starts[ends] = True
    starts[spaces[_NO_BLANK[data[spaces + 1]] & ~starts[spaces + 1]]] = True
    marks = np.flatnonzero(_IS_MARK[data])
    starts[marks[_IS_LETTER[data[marks - 1]]]] = True
    return np.flatnonzero(starts)


def _cuts_before_spaces(settings: dict) -> bool:
    """Whether a tokenizer never joins a space, or a mark after a letter, to the text before it, whatever follows."""
    before = settings.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not settings.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["content"].isalpha() or set(t["content"]) & {" ", *_MARKS}
                        for t in settings["added_tokens"]))


@lru_cache(maxsize=1)
def tokenize(settings: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function that gives the ids of each text as little-endian 32-bit integers.

    ``settings`` is the content of a tokenizer's JSON file. Words that came
    before, also in earlier tasks of the same process, are looked up where the
    tokenizer treats every word alike.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(settings)
    known: dict[bytes, bytes] = {}

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _cuts_before_spaces(json.loads(settings)):
        return lambda texts: whole([t or "" for t in texts])

    # How the tokenizer's model, which is much faster on single words than all of the tokenizer, spells letters.
    model = tokenizer.model
    spelt = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in " " + _LETTERS}

    def add(words: list[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode("utf-8")
            if _PLAIN_WORD.fullmatch(text):
                ids = [t.id for t in model.tokenize(text.translate(spelt))]
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        known.update(zip(others, whole([w.decode("utf-8") for w in others])))

    def by_words(texts: list[str | None]) -> list[bytes]:
        coded = [(t or "").encode("utf-8") for t in texts]
        ends = np.cumsum([0, *map(len, coded)])
        data = b"".join(coded)
        cuts = _word_starts(np.frombuffer(data, np.uint8), ends)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        new = [w for w in distinct if w not in known]
        add(new)
        found = [known[w] for w in distinct]
        for w in new:
            if len(w) > _REMEMBERED_BYTES:
                del known[w]
        # Where the ids of each distinct word stand among those of all, and where those of each word go.
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        which = words.indices.to_numpy()
        lengths = sizes[which]
        to = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.arange(to[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - to[:-1], lengths)]
        bounds = to[np.searchsorted(cuts, ends)].tolist()
        return [ids[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]

    return by_words


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Tokenize all ``docs`` with the tokenizer whose JSON file is at ``tokenizer``, and write their ids to ``path``.

    Documents come in ascending order of ``key``, NULL first, and by a hash of
    their text where keys repeat. ``end_id`` closes each document. A NULL text
    counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        settings = file.read()
    model = json.loads(settings)
    vocabulary = 1 + max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"]), end_id or 0])
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(
        *order).sortWithinPartitions(*order)

    def write(batches: Iterator) -> Iterator:
        to_ids = tokenize(settings)
        part, before = TaskContext.get().partitionId(), 0
        keys, texts, held = [], [], 0

        def group() -> dict:
            nonlocal held, before
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": [part], "before": [before], "n_ids": [len(ids)], "keys": [list(keys)],
                   "sizes": [[len(t) // 4 for t in texts]], "ids": [id_coder.encode(ids, vocabulary)]}
            before, held = before + len(ids), 0
            keys.clear()
            texts.clear()
            return row

        for some_keys, some_texts in batches:
            for part_of in slices(some_texts, 1 << 22):
                for k, ids in zip(some_keys[part_of], to_ids(some_texts[part_of])):
                    keys.append(k)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= GROUP_IDS:
                        yield group()
        if keys:
            yield group()

    kind = docs.schema[key].dataType.simpleString()
    map_columns(rows, write, f"part int, before long, n_ids long, keys array<{kind}>, sizes array<long>, ids binary",
                whole_partition=True).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, n_tokens, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own as little-endian 32-bit integers. A block whose checksum is wrong fails
    the job.
    """
    groups = spark.read.parquet(path)
    ends = groups.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each task that wrote the files.
    starts = F.broadcast(ends.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start")))

    def read(firsts, keys, sizes, codes):
        for first, names, lengths, code in zip(firsts, keys, sizes, codes):
            ids, ends = id_coder.decode(code), np.cumsum(lengths)
            for i in range(0, len(names), 1024):
                some = slice(i, i + 1024)
                yield {key: names[some], "start": first + ends[some] - lengths[some], "n_tokens": lengths[some],
                       "ids": [ids[e - n:e].tobytes() for e, n in zip(ends[some], lengths[some])]}

    kind = groups.schema["keys"].dataType.elementType.simpleString()
    return map_columns(groups.join(starts, "part").select(F.col("start") + F.col("before"), "keys", "sizes", "ids"),
                       read, f"`{key}` {kind}, start long, n_tokens long, ids binary")
