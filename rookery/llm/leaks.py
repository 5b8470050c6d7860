"""Passages of benchmark items inside training documents.

An item counts as leaked into a document when the document holds a passage
within a small edit distance of it. Candidates come from the q-gram lemma: a
passage with at most ``k`` edits shares at least ``n + 1 - q (k + 1)`` of the
item's ``n + 1 - q`` character q-grams, and all of these lie on few
neighbouring diagonals (place in the document minus place in the item). Shared
q-grams are therefore counted in overlapping diagonal bands; bands with enough
of them are verified by a banded alignment. Items shorter than a q-gram are
searched for as whole words, without edits.

Case and the kind and length of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns, row_mark, without

GRAM = 8
#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
#: Characters of benchmark items that are compared with all documents in one pass.
BLOCK_CHARS = 1 << 23
#: Shared q-grams that are counted at a time.
POSTINGS = 1 << 21
_BUCKETS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def grams(text: str) -> np.ndarray:
    """Each run of eight characters as one number; equal runs give equal numbers."""
    wide = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = np.concatenate([(wide ^ wide >> 8 ^ wide >> 16).astype(np.uint8), np.zeros(GRAM, np.uint8)])
    out = np.empty(len(text) + 1, np.uint64)
    for shift in range(GRAM):
        part = np.frombuffer(folded.data, "<u8", (len(folded) - shift) // GRAM, shift)
        out[shift::GRAM] = part[:len(out[shift::GRAM])]
    return out[:max(0, len(text) - GRAM + 1)]


def _bucket(gram: np.ndarray) -> np.ndarray:
    return ((gram * _MIX) >> np.uint64(64 - _BUCKETS)).astype(np.int64)


class Index:
    """The q-grams of a block of items, sorted, with a table of those that occur."""

    def __init__(self, items: list[tuple[object, str]]):
        self.short = [(k, t) for k, t in items if len(t) < GRAM]
        items = [(k, t) for k, t in items if len(t) >= GRAM]
        self.keys = [k for k, _ in items]
        self.texts = [t for _, t in items]
        if not items:
            return
        found = [grams(t) for t in self.texts]
        every = np.concatenate(found)
        order = np.argsort(every, kind="stable")
        self.gram = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in found])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.known = np.zeros(1 << _BUCKETS, bool)
        self.known[_bucket(every)] = True
        size = np.array([len(t) for t in self.texts])
        self.edits = size // CHARS_PER_EDIT
        self.width = np.maximum(1, self.edits)
        self.least = np.maximum(1, size + 1 - GRAM * (self.edits + 1))
        self.longest = int(size.max())

    def bands(self, text: str) -> list[tuple[int, int]]:
        """``(item, first diagonal)`` of every band with enough shared q-grams.

        A band is two edit budgets wide and starts one budget after the last,
        so the diagonals of any passage within the budget lie in one band.
        """
        gram = grams(text)
        at = np.flatnonzero(self.known[_bucket(gram)])
        low = np.searchsorted(self.gram, gram[at])
        times = np.searchsorted(self.gram, gram[at], "right") - low
        span = len(text) + self.longest + 4
        codes, counts = [], []
        cuts = np.searchsorted(np.cumsum(times), np.arange(0, times.sum() + POSTINGS, POSTINGS))
        for a, b in zip(cuts, cuts[1:]):
            n = times[a:b]
            posting = np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[posting]
            band = (np.repeat(at[a:b], n) - self.place[posting]) // self.width[item] + self.longest + 2
            code, count = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
            codes.append(code)
            counts.append(count)
        if not codes:
            return []
        code, back = np.unique(np.concatenate(codes), return_inverse=True)
        count = np.bincount(back, np.concatenate(counts), len(code))
        item = code // span
        kept = count >= self.least[item]
        first = (code % span - self.longest - 2) * self.width[item]
        return list(zip(item[kept].tolist(), first[kept].tolist()))

    def leaks(self, text: str) -> list[tuple[object, int, int, int]]:
        """``(item key, start, end, edits)`` of the best passage of each leaked item."""
        best: dict[int, tuple[int, int, int]] = {}
        letters = None
        for item, first in self.bands(text) if self.texts else []:
            if letters is None:
                letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
            edits, start, end = align(self.texts[item], letters, first, first + 2 * int(self.width[item]))
            if edits <= self.edits[item]:
                best[item] = min(best.get(item, (edits, start, end)), (edits, start, end))
        short = [(k, at, at + len(t), 0) for k, t in self.short if (at := whole_words(t, text)) >= 0]
        return short + [(self.keys[i], start, end, edits) for i, (edits, start, end) in best.items()]


def whole_words(item: str, text: str) -> int:
    """Where ``item`` first stands in ``text`` without a letter or digit next to it, or -1."""
    at = text.find(item)
    while at >= 0 and (text[at - 1:at].isalnum() or text[at + len(item):at + len(item) + 1].isalnum()):
        at = text.find(item, at + 1)
    return at


def align(item: str, letters: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a passage on diagonals ``first`` to ``last - 1``.

    Returns ``(edits, start, end)``. Costs are kept together with the start
    diagonal, so the cheapest way also tells where its passage begins.
    """
    width, step = last - first, 1 << 32
    size = len(item)
    row = np.full(width + size, -1, np.int64)
    low, high = max(0, first), min(len(letters), last + size)
    row[low - first:max(low, high) - first] = letters[low:high]
    wanted = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), np.int32)
    ramp = np.arange(width) * step
    cost = np.arange(width, dtype=np.int64)
    for i in range(size):
        new = cost + (row[i:i + width] != wanted[i]) * step
        np.minimum(new[:-1], cost[1:] + step, out=new[:-1])
        cost = np.minimum.accumulate(new - ramp) + ramp
    at = int(cost.argmin())
    edits, start = divmod(int(cost[at]), step)
    return edits, max(0, first + start), min(len(letters), first + at + size)


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of bounded size, by a hash of the item."""
    used = items.where(F.length(text) > 0).select(key, text)
    total = used.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    count = -(-total // BLOCK_CHARS)
    part = F.pmod(F.xxhash64(key, text), F.lit(max(1, count)))
    for number in range(count):
        rows = [(r[0], normal(r[1])) for r in used.where(part == number).collect()]
        if rows := [r for r in rows if r[1]]:
            yield rows


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item_key, start, end, edits)``: the items that leaked into each document.

    One row per document row and leaked item, for its passage with the fewest
    edits; ``start`` and ``end`` count characters of the document in lower
    case with single spaces. NULL and empty texts hold nothing, and empty items
    are never found. Without items or documents the result is empty. Items are sent to the executors in blocks of bounded
    size, each of which is compared with all documents.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, key), (items, item_key)))
    schema = f"`{key}` {kind}, `{item_key}` {item_kind}, start long, end long, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, item_key, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(Index(block))

        def run(keys, texts, sent=sent):
            rows = [(k, *leak) for k, t in zip(keys, texts) for leak in sent.value.leaks(normal(t))]
            yield {c: [r[i] for r in rows] for i, c in enumerate((key, item_key, "start", "end", "edits"))}

        result = result.union(map_columns(docs.select(key, text), run, schema))
    return result


def remove_leaked(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of any item.

    Items shorter than a q-gram are left out: clean texts hold them by chance. Each row is judged by its own text, also where keys are NULL or repeat.
    """
    marked = docs.select(row_mark(docs, key, text).alias("mark"), F.col(text).alias("text"))
    leaks = find_leaks(marked, items.where(F.length(F.trim(item_text)) >= GRAM), "mark", "text", item_key, item_text)
    return without(docs, stored(leaks.select("mark").distinct(), "leaked-rows"), key, text)
