"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus. Its documents are
repeated at the rate that brings the source to its share: every document
draws its own number of copies from a Poisson distribution with that rate as
its mean, from a hash of its key and text, so a rerun gives the same corpus and
no document depends on another. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import row_mark


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(1 << 52)


def poisson_table(rate: Column) -> Column:
    """Cumulative Poisson probabilities ``P(X <= k)`` for ``k = 0, 1, ...``.

    The table ends where the remaining probability is below 1e-15. Terms are
    built up as logarithms, so high rates don't underflow.
    """
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("term"), F.array(F.exp(-rate)).alias("sums"))
    steps = F.aggregate(F.sequence(F.lit(1), last), start, lambda s, k: F.struct(
        (s["term"] + F.log(rate) - F.log(k.cast("double"))).alias("term"),
        F.concat(s["sums"], F.array(
            F.element_at(s["sums"], -1) + F.exp(s["term"] + F.log(rate) - F.log(k.cast("double"))))).alias("sums")))
    return F.when(rate > 0, steps["sums"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7,
                     epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, rate)``: the mean number of copies of each source's documents.

    Sizes are characters of text. Without ``weights``, a source's target share
    is in proportion to its size to the power ``smoothing``, which lifts small
    sources; ``weights`` gives target weights by name instead, and sources it
    doesn't name get 0. The mixed corpus is ``epochs`` times as large as the
    documents together. A NULL source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("of")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        named = F.map_from_entries(F.array(*[F.struct(F.lit(k), F.lit(float(v))) for k, v in weights.items()]))
        weight = F.coalesce(named[F.col("of")], F.lit(0.0))
    weighed = stored(sizes.withColumn("weight", weight), "mixing-sizes")
    total = weighed.agg(F.sum("size"), F.sum("weight")).first()
    if not total[1]:
        return weighed.select("of", F.lit(0.0).alias("rate"))
    return weighed.select("of", (F.col("weight") / total[1] * total[0] * epochs / F.col("size")).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, epochs: float = 1.0,
        seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` repeated to the target weights, in a random order.

    Every row of the result is one copy, with the columns of ``docs`` and
    ``mix_copy`` (0, 1, ...), which replaces a column of that name. Documents
    that draw no copy are absent. Rows equal in key and text draw the same number.
    The order is that of the files and rows the result is written to: a copy's
    hash picks its partition and its place there. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, smoothing, epochs, source, text)
    tables = stored(rates.select("of", poisson_table(F.col("rate")).alias("table")), "mixing-rates")
    mark = row_mark(docs, key, text)
    names = [c for c in docs.columns if c != "mix_copy"]
    copies = docs.select(F.struct(*names).alias("row"), F.col(source).alias("from"), mark.alias("mark"),
                         _uniform(mark, F.lit(seed)).alias("draw")).join(
        tables, F.col("from").eqNullSafe(F.col("of"))).select(
        "row", "mark", F.size(F.filter("table", lambda p: p < F.col("draw"))).alias("n"))
    every = copies.where("n > 0").select("row", "mark", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("mix_copy"))
    shuffled = every.withColumn("place", F.xxhash64("mark", "mix_copy", F.lit(seed + 1))).repartition(
        "place").sortWithinPartitions(F.xxhash64("place"), "place")
    return shuffled.select("row.*", "mix_copy")
