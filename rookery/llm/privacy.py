"""Personal data in texts, and the words around it that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Removing them is not enough when the words next to one name the
same person: if a word occurs almost only in texts where it stands beside one
address, it reveals the address. The corpus tells how strongly: the share of a
word's places that lie in such documents, against the entity's own frequency,
is the information that the word discloses. Words above both thresholds are
removed too, wherever they stand in a document that holds the entity. This
holds for entities of any frequency, as most people's data occurs in one or two
documents. One place counts as having no such document, so a word that occurs
once in the corpus proves nothing.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns
from rookery.llm.vocabulary import WordHashes, slices, words_of

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of an entity that count as beside it.
BESIDE = 6
#: Share of a word's places, and one more, that lie in documents where it stands beside the entity.
LEAST_SHARE = 0.6
#: Information in bits that the word gives about the entity.
LEAST_BITS = 4.0

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Each starts at the first digit of a run: if a match fails there, it fails in the rest of the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word without the punctuation around it.
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f](?:[^ \t-\r]*[^\x00-/:-@\[-`{-\x7f])?")
_PUNCTUATION = bytes(range(48)) + b":;<=>?@[\\]^_`{|}~\x7f"


def _emails(text: str):
    """``[A-Za-z0-9._%+-]+@`` and a domain with a dot, found from each @ backwards."""
    ended, at = 0, text.find("@")
    while at >= 0:
        local = text[ended:at]
        size = len(local) - len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if size else None
        if domain:
            yield at - size, domain.end()
        ended = domain.end() if domain else at + 1
        at = text.find("@", ended)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in ``text``, by start and then kind.

    Within a kind, spans are the leftmost that don't overlap; one that fails
    its check (parts up to 255, card and phone length, Luhn) is dropped.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4
                                                                  for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _apart(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether a range of the text touches none of ``spans``."""
    starts, ends = [], []
    for _, a, b in spans:
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def apart(a: int, b: int) -> bool:
        last = bisect_left(starts, b) - 1
        return last < 0 or ends[last] <= a

    return apart


def word_places(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Hash and places of each different word of ``text`` outside ``spans``."""
    apart, places = _apart(spans), {}
    for m in _WORD.finditer(text):
        if apart(*m.span()):
            places.setdefault(_word(m[0]), []).append({"start": m.start(), "end": m.end()})
    return [{"term": _signed_hash(word), "places": at} for word, at in places.items()]


def beside(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Words near each entity, as hashes of the entity and the word."""
    apart, result = _apart(spans), []
    for kind, start, end in spans:
        entity = entity_hash(kind, text[start:end])
        before, after, begin, stop = [], [], start, end
        # Only as much text is read as holds the words that are wanted.
        reach = 64
        while len(before) < BESIDE and begin > 0:
            begin = max(0, start - reach)
            before = [m.span() for m in _WORD.finditer(text, begin, start)][0 if begin == 0 else 1:][-BESIDE:]
            reach *= 2
        reach = 64
        while len(after) < BESIDE and stop < len(text):
            stop = min(len(text), end + reach)
            after = [m.span() for m in _WORD.finditer(text, end, stop)][:None if stop == len(text) else -1][:BESIDE]
            reach *= 2
        for a, b in before + after:
            if apart(a, b):
                result.append({"entity": entity, "term": _signed_hash(_word(text[a:b]))})
    return result


def entity_hash(kind: str, text: str) -> int:
    """The same for all spellings of an entity."""
    name = text.lower() if kind == "email" else _digits(text) + kind
    return _signed_hash(name.encode("utf-8", "surrogatepass"))


def _word(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def _signed_hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def word_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(term, places)``: how often each word occurs, by hash."""
    def run(texts):
        memo = WordHashes()
        for part in slices(texts):
            words = [w.strip(_PUNCTUATION) for t in texts[part] for w in words_of(t)]
            term, places = np.unique(memo.of(words), return_counts=True)
            yield {"term": term.view(np.int64), "places": places}

    counted = map_columns(docs.select(F.col(text).cast("binary")), run, "term long, places long")
    return counted.groupBy("term").agg(F.sum("places").alias("places"))


def revealing_terms(near: DataFrame, held: DataFrame, frequencies: DataFrame, documents: int,
                    least_share: float, least_bits: float) -> DataFrame:
    """``(entity, term, bits)`` of words that disclose an entity.

    ``near`` has a row ``(row, entity, term, within)`` for each word beside an
    entity, ``within`` counting the word's places in that document, and
    ``held`` one ``(row, entity)`` for each entity of a row.
    """
    pairs = near.distinct().groupBy("entity", "term").agg(F.sum("within").alias("together"))
    holding = held.groupBy("entity").agg(F.count("*").alias("holding"))
    share = F.col("together") / (F.col("places") + 1)
    return pairs.join(holding, "entity").join(frequencies, "term").select(
        "entity", "term", share.alias("share"),
        F.log2(share * documents / F.col("holding")).alias("bits"),
    ).where((F.col("share") >= least_share) & (F.col("bits") >= least_bits)).select("entity", "term", "bits")


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 least_share: float = LEAST_SHARE, least_bits: float = LEAST_BITS) -> DataFrame:
    """``(key, spans)``: what to remove from each row of ``docs``, one row each.

    ``spans`` is an array of ``(start, rank, kind, end)`` in order, in code
    points with the end exclusive; ``rank`` is the kind's place in
    :data:`KINDS`. Spans of kind ``term`` are all places of words that
    disclose an entity of the same row. NULL and empty texts have no spans. Repeated rows count as
    separate documents.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(rows, keys, texts):
        found = [entities(t or "") for t in texts]
        words = [word_places(t, f) if f else [] for t, f in zip(texts, found)]
        counts = [{w["term"]: len(w["places"]) for w in ws} for ws in words]
        yield {"row": rows, key: keys,
               "found": [[{"start": a, "rank": KINDS.index(k), "kind": k, "end": b} for k, a, b in f] for f in found],
               "held": [list({entity_hash(k, t[a:b]) for k, a, b in f}) for t, f in zip(texts, found)],
               "near": [[n | {"within": c.get(n["term"], 0)} for n in beside(t, f)] if f else []
                        for t, f, c in zip(texts, found, counts)],
               "words": words}

    span = "struct<start: long, rank: int, kind: string, end: long>"
    every = stored(map_columns(
        docs.select(F.monotonically_increasing_id(), key, text), run,
        f"row long, `{key}` {kind}, found array<{span}>, "
        "held array<long>, near array<struct<entity: long, term: long, within: long>>, "
        "words array<struct<term: long, places: array<struct<start: long, end: long>>>>"), "private-entities")
    near = every.select("row", F.explode("near").alias("x")).select("row", "x.*")
    held = every.select("row", F.explode("held").alias("entity"))
    telling = stored(revealing_terms(
        near, held, word_frequencies(docs, text), every.count(), least_share, least_bits), "private-terms")
    words = every.select("row", F.explode("words").alias("x")).select("row", "x.*")
    # Few entities can hold most of a word's places, so this join stays small however common an entity is.
    marked = words.select("row", "term").join(telling, "term").join(
        held, ["row", "entity"], "left_semi").select("row", "term").distinct()
    terms = words.join(marked, ["row", "term"]).groupBy("row").agg(F.flatten(F.collect_list(F.transform(
        "places", lambda p: F.struct(p["start"].alias("start"), F.lit(KINDS.index("term")).alias("rank"),
                                     F.lit("term").alias("kind"), p["end"].alias("end"))))).alias("terms"))
    return every.join(terms, "row", "left").select(key, F.sort_array(F.concat(
        "found", F.coalesce("terms", F.array().cast(f"array<{span}>")))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with personal data generalised to its kind and telling words removed.

    A span that begins inside an earlier one only extends it.
    """
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["end"]
        between = F.substring(text, (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))
        label = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(
            F.when(fresh, F.concat(state["out"], between, label)).otherwise(state["out"]).alias("out"),
            F.greatest(state["end"], s["end"]).alias("end"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["end"] + 1).cast("int"), F.length(text))))
