"""Quality rules whose thresholds keep false rejections under a stated rate.

A rule rejects a document when one of its measures exceeds a cutoff. Cutoffs
are not guessed: documents labelled as good are held out, and for each stratum
the strictest set of cutoffs is chosen at which an exact binomial test shows
that all rules together reject at most a given share of good documents.

All rules grow stricter together, one step after the other. Steps are tested
from the most lenient on, and testing stops at the first that fails, so these
tests need no correction. Over strata the error is divided (Bonferroni). With
the stated confidence, then, no more good documents than allowed are rejected,
in any stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.context import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5

#: Measures that are high for poor text, with cutoffs from lenient to strict.
RULES = {
    "symbol_share": [2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_word_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "mean_word_chars": [20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in ``words``.

    Most texts repeat no window, which counting distinct windows shows at
    once. Otherwise windows are sorted by hash, so that equal ones are
    neighbours, and the words that their places cover are summed in order.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WINDOW_WORDS)]))

    def covered(h: Column) -> Column:
        order = F.sort_array(F.arrays_zip(h.alias("hash"), F.sequence(F.lit(0), F.size(h) - 1).alias("at")))

        def places(s: Column) -> Column:
            same = F.filter(s, lambda x, j: (F.get(s, j - 1)["hash"] == x["hash"]) | (F.get(s, j + 1)["hash"] == x["hash"]))
            return F.sort_array(F.transform(same, lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
        return F.aggregate(_let(order, places), start, lambda s, at: F.struct(
            (s["sum"] + at + WINDOW_WORDS - F.greatest(s["end"], at)).alias("sum"),
            (at + WINDOW_WORDS).alias("end")), lambda s: s["sum"])

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts and shares that rules use.

    Words are cut at ASCII white space. A NULL or empty text has no words and
    all its counts and shares are 0.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, "")).cast("long")
    ratio = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    kept = [c for c in docs.columns if c != text]
    return docs.select(*kept, words.alias("words"), lines.alias("lines"),
                       count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"[^A-Z]+").alias("n_capitals")).select(
        *kept, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "n_capitals").withColumns({
            "symbol_share": ratio("n_symbols", "n_words"),
            "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
            "repeated_word_share": ratio("n_repeat_words", "n_words"),
            "mean_word_chars": ratio("word_chars", "n_words"),
            "capital_share": ratio("n_capitals", "word_chars")}).drop("n_lines", "n_capitals")


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """``P(X <= successes)`` for a binomial ``X`` of ``trials`` at ``rate``, exactly."""
    odds = F.log(F.lit(rate / (1 - rate)))
    none = trials.cast("double") * F.log(F.lit(1 - rate))
    start = F.struct(none.alias("term"), F.exp(none).alias("sum"))

    def add(s: Column, k: Column) -> Column:
        term = s["term"] + F.log((trials - k + 1) / k) + odds
        return F.struct(term.alias("term"), (s["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(
        F.array().cast("array<bigint>"))
    return F.least(F.lit(1.0), F.aggregate(steps, start, add)["sum"])


def choose_cutoffs(held_out: DataFrame, stratum: str, false_rejection: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """``(stratum, rule, cutoff)`` from the measures of documents labelled as good.

    All rules together may reject at most ``false_rejection`` in each stratum;
    the chance that they do worse in any stratum is at most ``error``. A
    stratum in which not even the most lenient step passes has no rows.
    """
    steps = max(map(len, RULES.values()))

    def first_over(rule: str, cutoffs: list[float]) -> Column:
        met = F.size(F.filter(F.lit(cutoffs), lambda c: F.col(rule) <= c))
        return F.when(met < len(cutoffs), met).otherwise(steps)

    rejected_at = F.least(*[first_over(*rule) for rule in RULES.items()])
    seen = held_out.select(F.col(stratum).alias("stratum"), rejected_at.alias("at")).groupBy("stratum", "at").count()
    counts = seen.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).groupBy(
        "stratum", "step").agg(F.sum("count").alias("n"), F.sum(
            F.when(F.col("at") <= F.col("step"), F.col("count")).otherwise(0)).alias("rejected"))
    strata = F.size(F.collect_set(F.coalesce("stratum", F.lit(""))).over(Window.partitionBy(F.lit(0))))
    # With more rejected than the rate allows on average, no test can pass, and long sums are spared.
    passes = F.when(F.col("rejected") < false_rejection * F.col("n"), binomial_tail(
        F.col("rejected"), F.col("n"), false_rejection) <= F.lit(error) / strata).otherwise(False)
    so_far = Window.partitionBy("stratum").orderBy("step")
    strictest = counts.withColumn("passes", passes).withColumn("all_pass", F.min("passes").over(so_far)).where(
        "all_pass").groupBy("stratum").agg(F.max("step").alias("step"))
    return strictest.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.get(F.lit(cutoffs), F.least("step", F.lit(len(cutoffs) - 1))).alias("cutoff"))
        for rule, cutoffs in RULES.items()])).alias("x")).select("stratum", "x.*")


def judge(docs: DataFrame, good: DataFrame, stratum: str = "lang", key: str = "doc_id", text: str = "text",
          false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measures of every document, with ``base_failed``, ``failed_rules`` and ``kept``.

    ``good`` holds the keys of documents labelled as good. ``base_failed``
    marks texts under ten words or with over a fifth of their words repeated
    in five-word windows; these are not kept. Others are kept unless a rule's
    measure exceeds the cutoff of their stratum. A NULL stratum is a stratum
    of its own. Repeated rows are judged alike.
    """
    measured = stored(measure(docs.select(key, F.col(stratum).alias("stratum"), text), text), "quality-measures")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    held_out = measured.join(good.select(key).distinct(), key, "left_semi").where(~base)
    cutoffs = choose_cutoffs(held_out, "stratum", false_rejection, error).groupBy(
        F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cut"))
    over = F.array_compact(F.array(*[F.when(F.col(r) > F.col("cut")[r], F.lit(r)) for r in RULES]))
    return measured.join(stored(cutoffs, "quality-cutoffs"), F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        F.coalesce(over, F.array().cast("array<string>")).alias("failed_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
