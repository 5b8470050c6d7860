"""Licence notices in texts, also where they are misspelt.

Exact phrases are counted wherever their words stand in a row. Short notices
are also found with a few edits: a notice that may contain ``k`` edits is
split into ``k + 1`` pieces, one of which must occur unchanged (the pigeonhole
principle). Every place of a piece is a candidate, and the ``regex`` library's
bounded-error matching decides there and gives the span and its edits.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.batches import map_columns

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices and telling lines of common licences, as words, with their labels and the word that
#: names the licence, if one does.
NOTICES = {
    "licensed under the gnu general public license": ("gpl", "gnu"),
    "licensed under the apache license version": ("apache", "apache"),
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", None),
    "licensed under a creative commons attribution": ("cc-by", "attribution"),
    "gnu lesser general public license": ("lgpl", "lesser"),
    "gnu affero general public license": ("agpl", "affero"),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "redistribution and use in source and binary forms with or without modification": ("bsd", None),
    "this is free and unencumbered software released into the public domain": ("unlicense", None),
    "permission to use copy modify and or distribute this software for any purpose": ("isc", None),
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

#: Bytes of words (digits, letters and everything beyond ASCII) stay; others become spaces.
_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Notice:
    """A notice, its edit budget, and the pieces one of which must occur exactly.

    ``name`` may hold no edits: two of them turn one licence's name into another's.
    """

    def __init__(self, words: str, label: str, name: str | None = None):
        self.label, self.size = label, len(words)
        self.name = f" {name} ".encode() if name else b""
        self.edits = len(words) // CHARS_PER_EDIT
        cuts = [len(words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, words[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(f"(?b)(?: {regex.escape(words, special_only=False)} ){{e<={self.edits}}}")

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of each place in ``text`` (words between single spaces)."""
        windows = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset - self.edits - 2
                windows.append((max(0, start), start + self.size + 2 * self.edits + 4))
                at = text.find(piece, at + 1)
        found, reached = [], 0
        for start, end in sorted(windows):
            if end <= reached:
                continue
            # Latin-1 gives one character for each byte, so offsets stay true.
            for m in self.pattern.finditer(text[max(start, reached):end].decode("latin-1")):
                place = max(start, reached)
                if self.name not in text[place + m.start():place + m.end()]:
                    continue
                found.append((place + m.start(), place + m.end(), sum(m.fuzzy_counts)))
            if found:
                reached = max(reached, found[-1][1] - 1)
        return found


def scan(text: bytes | None, notices: list[Notice]) -> dict:
    """What one UTF-8 text holds; see :func:`scan_licences` for the fields."""
    words = (text or b"").lower().translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    starts, base, spans = [], set(), []
    for phrase, label in PHRASES.items():
        needle = f" {phrase} ".encode()
        at = line.find(needle)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = line.find(needle, at + 1)
    score = 1.0 if starts else 0.0
    found = [(notice, *span) for notice in notices for span in notice.spans(line)]
    if starts or found:
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = np.searchsorted(spaces, starts).tolist()
    for notice, start, end, edits in found:
        spans.append({"label": notice.label, "first_word": int(np.searchsorted(spaces, start + 1)) - 1,
                      "end_word": int(np.searchsorted(spaces, end - 1)), "edits": edits})
        score = max(score, 1 - edits / notice.size)
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {s["label"] for s in spans})), "score": score, "spans": spans,
    }


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices of every row of ``docs``, one row each.

    Words are runs of ASCII letters (case is ignored), digits and characters
    beyond ASCII. ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` tell where :data:`PHRASES` stand exactly; ``labels`` adds
    those of :data:`NOTICES`, which ``spans`` lists with their word range (end
    exclusive) and edits. ``score`` is 1 for an exact phrase, else the share
    of the best notice's characters without an edit, else 0. A NULL or empty
    text has no words and empty labels. Repeated rows give repeated results.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, spans array<struct<label: string, first_word: long, end_word: long, edits: int>>")

    def run(keys, texts):
        notices = [Notice(words, *licence) for words, licence in NOTICES.items()]
        rows = [scan(t, notices) for t in texts]
        yield {key: keys} | {k: [r[k] for r in rows] for k in (
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}

    return map_columns(docs.select(key, F.col(text).cast("binary")), run, f"`{key}` {kind}, {fields}")
