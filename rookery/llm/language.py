"""Language identification with a small convolutional network over bytes.

The network reads a text as UTF-8 bytes in fixed-length windows. Filters of
several widths slide over a window, the strongest response of each filter is
kept, and a softmax layer turns these into language probabilities. A text's
language is the one with the highest probability over all of its windows.

The network is trained in numpy from a bounded sample of labelled texts and
then applied to whole texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns, row_mark, without
from rookery.llm.vocabulary import slices

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows that are classified together, so that the arrays stay in the cache.
STRIP = 256

#: Bytes as the network sees them: ASCII letters in lower case.
_FOLD = bytes(range(256)).lower()


@dataclass
class ByteNetwork:
    """``filters[k]`` has shape (width, 256, FILTERS): weights by offset and byte."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, and where it was."""
        best, where = [], []
        for table in self.filters:
            width = len(table)
            span = windows.shape[1] - width + 1
            total = np.take(table[0], windows[:, :span], axis=0)
            for k in range(1, width):
                total += np.take(table[k], windows[:, k:k + span], axis=0)
            at = total.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None, :], axis=1)[:, 0, :])
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), where

    def fast_responses(self, windows: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """As ``responses`` without the places, with two bytes looked up at once."""
        couples = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        best = []
        for table, joined in zip(self.filters, pairs, strict=True):
            width = len(table)
            span = windows.shape[1] - width + 1
            total = np.take(joined[0], couples[:, :span], axis=0)
            for k in range(2, width - 1, 2):
                total += np.take(joined[k // 2], couples[:, k:k + span], axis=0)
            if width % 2:
                total += np.take(table[-1], windows[:, width - 1:width - 1 + span], axis=0)
            best.append(total.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0)

    def paired_tables(self) -> list[np.ndarray]:
        """For each filter width, the summed weights of neighbouring byte pairs."""
        return [np.stack([(t[k][:, None, :] + t[k + 1][None, :, :]).reshape(65536, -1)
                          for k in range(0, len(t) - 1, 2)]) for t in self.filters]

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.dense + self.offset
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and for each text the number of its first one.

    The last window of a text is filled up with zero bytes; an empty text has
    one window.
    """
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    joined = b"".join([t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts)]).translate(_FOLD)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.cumsum([0, *counts[:-1]])


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts by Adam on the cross-entropy of windows."""
    languages = sorted(set(labels))
    windows, first = as_windows([t.encode() for t in texts])
    counts = np.diff([*first, len(windows)])
    target = np.repeat([languages.index(x) for x in labels], counts)
    weight = 1 / np.maximum(np.bincount(target, minlength=len(languages)), 1)[target]
    weight *= len(target) / weight.sum()
    rng = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for table in filters:
        table[:, 0] = 0
    net = ByteNetwork(languages, filters, np.zeros(size, np.float32),
                      rng.normal(0, 0.3, (size, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.dense, net.offset]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = windows[rows]
            hidden, where = net.responses(x)
            error = np.exp(net.log_probabilities(hidden))
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= (weight[rows] / len(rows))[:, None]
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for k, table in enumerate(net.filters):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    seen = np.take_along_axis(x, where[k] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), part)
                slope[:, 0] = 0
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, per_language: int, key: str = "doc_id",
                    text: str = "text", label: str = "lang") -> tuple[list[str], list[str]]:
    """About ``per_language`` excerpts for each language, chosen by a hash of key and text.

    Rows without a label, or whose text has no letter, are left out. An
    excerpt is up to four windows long and starts at a place given by the same
    hash. Labels are classes of the model, so there are few.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not sizes:
        return [], []
    mark = row_mark(labelled, key, text)
    draw = F.pmod(F.xxhash64(mark, F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    start = F.floor(F.pmod(F.xxhash64(mark, F.lit("start")), F.greatest(F.length(text) - 4 * WINDOW, F.lit(0)) + 1)) + 1
    rows = labelled.where(draw < share[F.col(label)]).where(F.col(text).rlike(r"\p{L}")).select(
        F.substring(text, start.cast("int"), F.lit(4 * WINDOW)).alias("t"), F.col(label).alias("l"), key
    ).collect()
    rows.sort(key=lambda r: (str(r[2]), r[1], r[0]))
    return [r.t for r in rows], [r.l for r in rows]


def identify(docs: DataFrame, net: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` keys with ``lang_pred`` and ``score``, one row per row of ``docs``.

    ``score`` is the mean probability of the predicted language over the
    windows of the text. A NULL text, or one without a letter, is ``und``
    with score 0, as is every text if there was nothing to learn from
    (``net`` is None). Equal probabilities go to the language that sorts first.
    """
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((net, net.paired_tables()) if net else None)

    def run(keys, texts, has_letter):
        languages, scores = [UNDETERMINED] * len(keys), [0.0] * len(keys)
        rows = [i for i, x in enumerate(has_letter) if x] if sent.value else []
        # Texts are taken in slices so that their windows never fill the memory.
        for part in slices([texts[i] for i in rows], 1 << 22):
            part = rows[part]
            model, pairs = sent.value
            windows, first = as_windows([texts[i] for i in part])
            logs = np.concatenate([
                model.log_probabilities(model.fast_responses(windows[s:s + STRIP], pairs))
                for s in range(0, len(windows), STRIP)])
            best = np.add.reduceat(logs, first, axis=0).argmax(axis=1)
            share = np.add.reduceat(np.exp(logs), first, axis=0)
            count = np.diff([*first, len(windows)])
            for j, i in enumerate(part):
                languages[i] = model.languages[best[j]]
                scores[i] = float(min(1.0, share[j, best[j]] / count[j]))
        yield {key: keys, "lang_pred": languages, "score": scores}

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, F.col(text).cast("binary"), lettered.alias("lettered")), run,
                       f"`{key}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, net: ByteNetwork | None, key: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language cannot be told.

    These are the rows without a letter, with or without a network, and rows
    without a label whose score is below that of every labelled text: the
    network is less sure of them than of any text known to be in a language
    that it has learned. Without labelled rows no score is too low. Each row is
    judged by its own text, also where keys are NULL or repeat.
    """
    if net is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    marks = docs.select(row_mark(docs, key, text).alias("mark"), F.col(text).alias("text"), F.col(lang).alias("label"))
    scored = stored(identify(marks, net, "mark", "text"), "language-scores")
    lettered = F.col("lang_pred") != UNDETERMINED
    labelled = marks.where("label IS NOT NULL").select("mark")
    least = scored.where(lettered).join(labelled, "mark", "left_semi").agg(F.min("score")).first()[0] or 0.0
    rejected = scored.where(~lettered | (F.col("score") < least)).select("mark")
    return without(docs, stored(rejected.distinct(), "language-rejected"), key, text)
