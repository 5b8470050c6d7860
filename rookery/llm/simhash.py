"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits: each is the majority vote of that bit
in the hashes of its word shingles. Two fingerprints link when they differ in
at most ``max_bits`` bits, and linked documents form groups.

To find the links, each fingerprint is cut into segments. If two fingerprints
are within the limit, some segment of theirs differs in few bits, so the two
small Hamming balls around that segment's values share a point. Every
fingerprint is filed under all points of its balls, fingerprints that meet
under a point are candidates, and the whole distance decides. The work grows
with the number of different fingerprints, not with the number of copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns, row_mark, without
from rookery.operators.components import components

HASH_SEED = 42
#: Meeting points with more fingerprints than this are settled without pairs.
CROWDED = 4096
#: The segments. Two fingerprints within the limit differ, in one of them, by at
#: most half of it; balls of half that radius, rounded up, then meet.
HALVES = (range(0, 32), range(32, 64))


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of UTF-8 ``text`` as a signed 64-bit number.

    ASCII letters are lower-cased and words are cut at ASCII white space. A
    text with fewer words than a shingle is one shingle; without words
    (or NULL) it has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in map(b" ".join, zip(*shifted))])
    votes = np.zeros(64, np.int64)
    rows = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    for start in range(0, len(rows), 65536):
        votes += np.unpackbits(rows[start:start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(rows)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` with one row per row of ``docs``."""
    def run(keys, texts):
        yield {key: keys, "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, F.col(text).cast("binary")), run, f"`{key}` {kind}, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ball(bits: range, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flips))
            for r in range(radius + 1) for flips in combinations(bits, r)]


def _shared_point(radius: int) -> Column:
    """The one point, of all that a and b of a pair share, under which it counts.

    It is a's segment with the lowest ``radius`` of the differing bits flipped.
    """
    differing = F.col("a.own").bitwiseXOR(F.col("b.own"))
    rest = differing
    for _ in range(radius):
        rest = rest.bitwiseAND(F.coalesce(F.try_subtract(rest, F.lit(1)), F.lit((1 << 63) - 1)))
    return F.col("a.own").bitwiseXOR(differing).bitwiseXOR(rest)


def _points(prints: DataFrame, masks: list[int]) -> DataFrame:
    return prints.select("fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask"))


def _meetings(prints: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint under each point of its balls where it meets others, ``n`` in all."""
    filed = None
    for segment in HALVES:
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in segment))))
        part = _points(prints, _ball(segment, radius)).select(
            "fingerprint", F.lit(segment.start).alias("segment"), own.alias("own"),
            own.bitwiseXOR(F.col("mask")).alias("point"))
        filed = part if filed is None else filed.union(part)
    meeting = filed.groupBy("segment", "point").agg(F.count("*").alias("n")).where("n > 1")
    return filed.join(meeting.hint("merge"), ["segment", "point"])


def links(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)``: links that connect exactly the fingerprints within ``max_bits``.

    ``prints`` holds different fingerprints. Where few fingerprints meet, each
    pair within the limit is a link. Where more than ``crowded`` meet, their
    fingerprints are filed under every point of whole-width balls of half the
    limit; all that meet there are within the limit of each other, so a link
    from each to the smallest one connects them and the rows grow with the
    number of fingerprints, not its square.

    Every join shuffles both sides. The planner takes a table of points to be as
    small as the fingerprints it comes from and would send it whole through the
    driver.
    """
    radius = (max_bits // 2 + 1) // 2
    met = stored(_meetings(prints, radius), "simhash-meetings")

    few = met.where(F.col("n") <= crowded)
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    pairs = few.alias("a").join(few.alias("b").hint("merge"), ["segment", "point"]).where(
        (F.col("a.fingerprint") < F.col("b.fingerprint")) & (distance <= max_bits)
        & (F.col("point") == _shared_point(radius))
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    dense = met.where(F.col("n") > crowded).select("fingerprint").distinct()
    near = _points(dense, _ball(range(64), max_bits // 2)).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
    centres = near.groupBy("point").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(centres.hint("merge"), "point").select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    return pairs.union(stars).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest key reachable over links, the row's own
    included. Texts without words share fingerprint 0 and are linked like any
    other. Repeated rows give repeated results; an empty table gives none;
    other columns are ignored. ``max_bits`` must be even, since two equal
    halves of the limit decide where crowded fingerprints meet.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    every = stored(fingerprints(docs, shingle_words, key, text), "simhash-fingerprints")
    different = stored(every.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash-different")
    joined = components(links(different.select("fingerprint"), max_bits), "a", "b").select(
        F.col("node").alias("fingerprint"), "component")
    grouped = joined.join(different.hint("merge"), "fingerprint")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("linked_first"))
    linked = stored(grouped.join(smallest.hint("merge"), "component").select("fingerprint", "linked_first"), "simhash-linked")
    named = different.join(linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_first", "first").alias("component_id"))
    return every.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    A NULL key is the smallest. Different texts under one key are documents of
    their own; of rows that repeat both key and text one stays.
    """
    marked = docs.select(F.struct(F.col(key).alias("key"), row_mark(docs, key, text).alias("mark")).alias("row"),
                         F.col(text).alias("text"))
    groups = stored(near_duplicate_groups(marked, shingle_words, max_bits, "row", "text").select(
        "row.mark", (F.col("row") != F.col("component_id")).alias("later")), "simhash-groups")
    kept = without(docs, stored(groups.where("later").select("mark").distinct(), "simhash-removed"), key, text)
    repeated = stored(groups.where("not later").groupBy("mark").count().where("count > 1").select("mark"),
                      "simhash-repeated")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated, key, text).union(
        kept.join(repeated, row_mark(kept, key, text) == repeated["mark"], "left_semi").dropDuplicates([key, text]))
