"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Words and word pairs of the training texts are counted by Spark. The filter
stores each of them once for every power of two that its count reaches, so a
count is read back as a range, by asking for one power after the other until
the filter says no. Every n-gram is stored, however rare, and the
filter grows with their number. It is sent to all executors.

The probability of a word is the share of its pair among the words that
followed the one before, smoothed by the word's own frequency. Counts are taken
at the lower end of their range, but those divided by at the upper end, so that
the probabilities of all words after one never add up to more than 1.

Exact word counts are needed too, for a baseline score. Frequent words are
looked up in a bounded table on the executors; the few rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns
from rookery.llm.vocabulary import WordHashes, slices, words_of

#: The token that ends every text. No word holds a line break.
END = b"\n"
#: The filter has two to the power of this many blocks. All bits of an n-gram lie in one block.
BLOCKS = 13
#: Bits of a block with few n-grams, in which answers are hardly ever wrong.
LEAST_BITS = 1 << 15
PROBES = 5
BITS_PER_ENTRY = 12
#: Frequent words whose exact counts every executor holds.
FREQUENT = 1 << 20
#: Weight of a word's own frequency against what followed the word before.
SMOOTHING = 50.0

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _B
    return x ^ x >> np.uint64(29)


def token_hashes(texts: list[bytes | None], memo: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text begins."""
    words, first = [], []
    for t in texts:
        first.append(len(words))
        words += words_of(t)
        words.append(END)
    return memo.of(words), np.array(first)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before. Before a text's first token stands an end."""
    before = np.roll(tokens, 1)
    return _mix(before * _A ^ tokens)


def level(n: Column) -> Column:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return F.length(F.bin(n))


def _places(gram: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Places within its block, of ``size`` bits, of the bits that say ``gram`` has reached ``level``."""
    drawn = _mix(gram + np.uint64(level * int(_A) % (1 << 64)))
    step, half = drawn >> np.uint64(32) | np.uint64(1), np.uint64(32)
    for i in range(PROBES):
        yield ((drawn + np.uint64(i) * step & np.uint64((1 << 32) - 1)) * size >> half).astype(np.int64)


def filled_block(gram: np.ndarray, n: np.ndarray) -> bytes:
    """The block that holds the n-grams ``gram`` with counts ``n``, as large as they need."""
    levels = np.frexp(n)[1]
    size = max(LEAST_BITS, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8)
    bits = np.zeros(size, bool)
    for k in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(gram[levels >= k], k, np.uint64(size)):
            bits[place] = True
    return np.packbits(bits).tobytes()


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n, bits)``: exact counts of all words, and the filter's blocks.

    Rows of words have no ``bits``; rows of blocks have no ``n``, and ``gram``
    is the block's number. Each batch of texts sends one row for each of its
    n-grams, so none is hot, and one task counts all that fall into a block.
    """
    def split(texts):
        memo = WordHashes()
        for part in slices(texts):
            tokens, _ = token_hashes(texts[part], memo)
            for pair, hashes in ((False, tokens), (True, pair_hashes(tokens))):
                gram, n = np.unique(hashes, return_counts=True)
                yield {"pair": np.full(len(gram), pair), "gram": gram.view(np.int64), "n": n}

    def finish(held):
        block, pair, gram, n = map(np.concatenate, zip(*held))
        sums = []
        for kind in (~pair, pair):
            own, at = np.unique(gram[kind], return_inverse=True)
            sums.append((own, np.bincount(at, n[kind], len(own)).astype(np.int64)))
        (words, times), (pairs, together) = sums
        bits = filled_block(np.concatenate([words, pairs]).view(np.uint64), np.concatenate([times, together]))
        return pa.RecordBatch.from_arrays([
            pa.array([*words, block[0]], pa.int64()), pa.array([*times, None], pa.int64()),
            pa.array([None] * len(words) + [bits], pa.binary())], ["gram", "n", "bits"])

    def run(batches):
        held = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cuts = [0, *(np.flatnonzero(np.diff(columns[0])) + 1), len(columns[0])]
            for a, b in zip(cuts, cuts[1:]):
                if held and a < b and held[0][0][0] != columns[0][a]:
                    yield finish(held)
                    held = []
                if a < b:
                    held.append([c[a:b] for c in columns])
        if held:
            yield finish(held)

    counted = map_columns(docs.select(F.col(text).cast("binary")), split, "pair boolean, gram long, n long")
    return counted.select(F.shiftrightunsigned("gram", 64 - BLOCKS).alias("block"), "pair", "gram", "n").repartition(
        "block").sortWithinPartitions("block").mapInArrow(run, "gram long, n long, bits binary")


@dataclass
class Filter:
    """All blocks in a row; ``start`` and ``size`` say where each begins, in bytes, and its bits."""

    table: np.ndarray
    start: np.ndarray
    size: np.ndarray


def join_blocks(blocks: DataFrame) -> Filter:
    """The filter from ``(gram, bits)``; blocks come to the driver one part of the table after the other."""
    # A block without n-grams is the empty byte at the start.
    parts, end = [np.zeros(1, np.uint8)], 1
    start, size = np.zeros(1 << BLOCKS, np.int64), np.full(1 << BLOCKS, 8, np.uint64)
    for r in blocks.select("gram", "bits").toLocalIterator():
        start[r.gram], size[r.gram] = end, 8 * len(r.bits)
        parts.append(np.frombuffer(r.bits, np.uint8))
        end += len(r.bits)
    return Filter(np.concatenate(parts), start, size)


def least_counts(known: Filter, gram: np.ndarray) -> np.ndarray:
    """The power of two that each n-gram's count reaches, as the filter remembers it, or 0.

    The count itself is below twice that.
    """
    found, left, reached = np.zeros(len(gram)), np.arange(len(gram)), 0
    while len(left):
        reached += 1
        own = gram[left]
        block, held = (own >> np.uint64(64 - BLOCKS)).astype(np.int64), np.ones(len(left), bool)
        start = known.start[block]
        for place in _places(own, reached, known.size[block]):
            held &= (known.table[start + (place >> 3)] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
        left = left[held]
        found[left] = 2.0 ** (reached - 1)
    return found


def _least_level(sizes: dict[int, int], room: int) -> int:
    """The lowest level from which on all words fit into ``room``."""
    total, least = 0, max(sizes, default=0) + 1
    for k in sorted(sizes, reverse=True):
        total += sizes[k]
        if total > room:
            break
        least = k
    return least


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under a model of ``training``.

    One row per row of ``docs``: ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (exact word frequencies, one added to each count) and
    ``score`` (the n-gram model). NULL and empty texts consist of their end.
    Without training texts all words are equally unknown.
    """
    ngrams = stored(count_ngrams(training, text), "lm-counts")
    words = ngrams.where("n is not null").select("gram", "n")
    sizes = words.groupBy(level(F.col("n")).alias("level")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(r.n for r in sizes), sum(r.words for r in sizes)
    frequent = _least_level({r.level: r.words for r in sizes}, FREQUENT)
    table = join_blocks(ngrams.where("n is null"))
    exact = words.where(level(F.col("n")) >= frequent).toArrow()
    grams = exact["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    sent = docs.sparkSession.sparkContext.broadcast((table, grams[order], exact["n"].to_numpy()[order]))

    def run(rows, keys, texts):
        memo = WordHashes()
        table, known, times = sent.value
        # Small slices leave the memory to the filter.
        for part in slices(texts, 1 << 21):
            tokens, first = token_hashes(texts[part], memo)
            word, at = np.unique(tokens, return_inverse=True)
            pair, pair_at = np.unique(pair_hashes(tokens), return_inverse=True)
            seen = least_counts(table, word)
            before = np.maximum(2 * seen - 1, 0)[np.roll(at, 1)]
            together = np.minimum(least_counts(table, pair)[pair_at], before)
            own = ((seen + 1) / (total + distinct + 1))[at]
            model = np.log10((together + SMOOTHING * own) / (before + SMOOTHING))
            place = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
            common = known[place] == word if len(known) else np.zeros(len(word), bool)
            logs = np.zeros(len(word))
            logs[common] = np.log10(times[place[common]] + 1.0)
            rare = ~common[at]
            per_text = np.add.reduceat(rare, first, dtype=np.int64)
            yield {"row": rows[part], key: keys[part], "n_tokens": np.diff([*first, len(tokens)]),
                   "common": np.diff([*first, len(tokens)]) - per_text, "logs": np.add.reduceat(logs[at], first),
                   "score": np.add.reduceat(model, first),
                   "rare": np.split(tokens[rare].view(np.int64), np.cumsum(per_text)[:-1])}

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(map_columns(
        docs.select(F.monotonically_increasing_id(), key, F.col(text).cast("binary")), run,
        f"row long, `{key}` {kind}, n_tokens long, common long, logs double, score double, rare array<long>",
    ), "lm-scores")
    rest = scored.select("row", F.explode("rare").alias("gram")).join(
        words.where(level(F.col("n")) < frequent), "gram").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    zero = F.lit(0)
    return scored.join(rest, "row", "left").select(
        key, "n_tokens", (F.col("common") + F.coalesce("found", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", zero) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
         ).alias("base_score"), "score")
