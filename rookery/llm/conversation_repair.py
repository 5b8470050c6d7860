"""Repairing the structure of conversations with the fewest edits.

A trainable conversation is empty, or has an optional system turn and then
pairs of a user's and an assistant's turn. Rows that are blank or repeat an
earlier row must go. The cheapest edits are found by a Viterbi search over the
four states that such a conversation can be in. Its survivors' edits form a
tree of back pointers, and as soon as all survivors share an edit it is final
and leaves the tree. A conversation of any length therefore streams through in
little memory, while ties are still decided by the whole list of edits.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.batches import map_rows

KEEP, REROLE, DELETE, INSERT = b"K", b"R", b"D", b"I"
#: What each edit costs; a truncated row that stays costs TRUNCATED on top.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

#: What a repaired conversation holds so far: nothing, a system turn, a last user turn, whole pairs.
EMPTY, SYSTEM, USER, PAIRS = range(4)
#: The state that a turn with this initial leads to, by the state before.
NEXT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, PAIRS: USER}, "a": {USER: PAIRS}}
#: The initial of the turn that is inserted or given a new role in each state.
WANTED = {EMPTY: "u", SYSTEM: "u", PAIRS: "u", USER: "a"}
ROLES = {"u": "user", "a": "assistant"}
#: The most by which going on from the first state can cost more than from the second.
DETOUR = {(EMPTY, SYSTEM): 0, (EMPTY, USER): 3, (EMPTY, PAIRS): 0, (SYSTEM, EMPTY): 6, (SYSTEM, USER): 3,
          (SYSTEM, PAIRS): 6, (USER, EMPTY): 3, (USER, SYSTEM): 3, (USER, PAIRS): 3, (PAIRS, EMPTY): 4,
          (PAIRS, SYSTEM): 0, (PAIRS, USER): 3}


#: Rows after which chains in the tree of back pointers are joined.
TIDY_EVERY = 64


class Edits:
    """A stretch of edits in the tree of back pointers, with the number of stretches and survivors that follow it."""

    __slots__ = ("before", "text", "followers")

    def __init__(self, before: Edits | None, text: bytes):
        self.before, self.text, self.followers = before, bytearray(text), 1


class Survivor(NamedTuple):
    """The cheapest edits that lead to a state.

    ``rank`` orders the survivors by the text of all their edits up to the row
    before, and ``since`` holds the edits after that. The two together compare
    whole lists of edits, however long they are.
    """

    cost: int
    rank: int
    since: bytes
    edits: Edits


class Search:
    """The cheapest edits of one conversation, ties to the lesser text of edits.

    :meth:`take` reads the next row and :meth:`finish` ends the conversation;
    both return the edits that have become final.
    """

    def __init__(self):
        self.root = Edits(None, b"")
        self.best = {EMPTY: Survivor(0, 0, b"", self.root)}
        self.rows = 0
        self._insert()

    def take(self, initial: str, truncated: bool = False, drop: int = 0) -> bytes:
        """Read a row whose role has ``initial``, or ``drop`` rows that must be deleted."""
        found: dict[int, Survivor] = {}
        stays = TRUNCATED if truncated else 0

        def offer(state: int, s: Survivor, cost: int, edit: bytes) -> None:
            new = Survivor(s.cost + cost, s.rank, s.since + edit, s.edits)
            if state not in found or new[:3] < found[state][:3]:
                found[state] = new

        for state, s in self.best.items():
            if drop:
                offer(state, s, drop * COSTS[DELETE], DELETE * drop)
                continue
            offer(state, s, COSTS[DELETE], DELETE)
            if state in NEXT.get(initial, ()):
                offer(NEXT[initial][state], s, COSTS[KEEP] + stays, KEEP)
            offer(NEXT[WANTED[state]][state], s, COSTS[REROLE] + stays, REROLE)
        self._grow(found)
        self._insert()
        self._drop_hopeless()
        self.rows += 1
        if self.rows % TIDY_EVERY == 0:
            self._tidy()
        return self._final()

    def finish(self) -> bytes:
        at = min((self.best[s] for s in (EMPTY, PAIRS) if s in self.best), key=itemgetter(0, 1, 2)).edits
        parts = []
        while at is not self.root:
            parts.append(at.text)
            at = at.before
        return b"".join(reversed(parts))

    def _grow(self, found: dict[int, Survivor]) -> None:
        """Put the new survivors at the ends of the tree, and let go of what none of them uses."""
        ranks = {whole: i for i, whole in enumerate(sorted({s[1:3] for s in found.values()}))}
        old, best = [s.edits for s in self.best.values()], {}
        used = [s.edits for s in found.values()]
        for state, s in found.items():
            edits = s.edits
            last = s.since.lstrip(INSERT)
            edits.followers += 1
            if edits is self.root or edits.followers > 2 or sum(u is edits for u in used) > 1:
                edits = Edits(edits, last)
            else:
                edits.text += last
            best[state] = Survivor(s.cost, ranks[s[1:3]], b"", edits)
        self.best = best
        for edits in old:
            self._release(edits)

    def _release(self, edits: Edits) -> None:
        edits.followers -= 1
        while not edits.followers and edits is not self.root:
            edits = edits.before
            edits.followers -= 1

    def _insert(self) -> None:
        """Let survivors reach further states by inserting turns."""
        waiting = deque(self.best)
        while waiting:
            state = waiting.popleft()
            s = self.best[state]
            target = NEXT[WANTED[state]][state]
            new = (s.cost + COSTS[INSERT], s.rank, s.since + INSERT)
            held = self.best.get(target)
            if held is None or new < held[:3]:
                s.edits.followers += 1
                self.best[target] = Survivor(*new, Edits(s.edits, INSERT))
                waiting.append(target)
                if held:
                    self._release(held.edits)

    def _drop_hopeless(self) -> None:
        """Drop survivors that another one beats whatever follows."""
        for state in list(self.best):
            if any(self.best[state].cost > o.cost + DETOUR[s, state] for s, o in self.best.items() if s != state):
                self._release(self.best.pop(state).edits)

    def _tidy(self) -> None:
        """Join stretches that only one other follows."""
        ends = {id(s.edits) for s in self.best.values()}
        for s in self.best.values():
            at = s.edits
            while at is not self.root and at.before is not self.root:
                before = at.before
                if before.followers == 1 and id(before) not in ends:
                    before.text += at.text
                    at.text, at.before = before.text, before.before
                else:
                    at = before

    def _final(self) -> bytes:
        """Edits that all survivors share leave the tree."""
        ends = {id(s.edits) for s in self.best.values()}
        if self.root.followers != 1 or id(self.root) in ends:
            return b""
        path, at, out = [], next(iter(self.best.values())).edits, bytearray()
        while at is not self.root:
            path.append(at)
            at = at.before
        while path and self.root.followers == 1 and id(self.root) not in ends:
            self.root = path.pop()
            self.root.before = None
            out += self.root.text
        self.root.text.clear()
        return bytes(out)


#: ASCII white space, which makes no text.
BLANKS = " \t\n\v\f\r"


def find_faults(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                ) -> DataFrame:
    """Rows of conversations in order, without their texts, and the first fault of each.

    One result row stands for all ``copies`` of a row that are equal in
    conversation, turn, role and text: ``(conv_id, turn, a, b, initial, copies,
    fault, illegal)``. ``a`` and ``b`` are hashes of role and text. NULL turns
    come first; rows of one turn follow ``a`` and ``b``. ``fault`` is ``blank``,
    ``duplicate`` (an earlier row has the same role and text), ``truncated`` (no
    full stop, exclamation or question mark at the end) or NULL. If only the
    first copy is no duplicate, ``fault`` is that copy's. ``illegal`` counts
    neighbours, the copies' own included, whose roles cannot follow each
    other. A NULL role or text counts as empty. Rows without a conversation
    are left out.
    """
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    end = F.rtrim(said[1], F.lit(BLANKS))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"),
        *[F.xxhash64(F.lit(lane), *said).alias(lane) for lane in "ab"], F.substring(said[0], 1, 1).alias("initial"),
        F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(*".!?"), "truncated").alias("fault")).groupBy(
        "conv_id", "turn", "a", "b", "initial", "fault").agg(F.count("*").alias("copies"))
    order = [F.col("turn").asc_nulls_first(), "a", "b"]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "a", "b").orderBy(*order)) > 1
    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy(*order)), "initial")
    return rows.withColumns({
        "fault": F.when((F.col("fault") == "blank").eqNullSafe(True), F.col("fault")).when(
            earlier, "duplicate").otherwise(F.col("fault")),
        "illegal": F.col("copies") - 1 + F.coalesce((~pair.isin("su", "ua", "au")).cast("long"), F.lit(0))})


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, times, cost, role, a, b)``: the edits that repair each conversation, in order.

    ``faults`` comes from :func:`find_faults`. ``edit`` is K (keep), R (new
    role), D (delete) or I (insert an empty turn). ``role`` is the role that R
    and I give; ``a`` and ``b`` point to the row of K and R. Of equally cheap
    edits, those whose letters come first in the alphabet are taken. One task
    reads a conversation, as a stream.
    """
    ordered = faults.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "a", "b").select(
        "conv_id", "a", "b", "initial", "copies", "fault")

    def repair(stream: Iterator[tuple]) -> Iterator[tuple]:
        for conv, rows in groupby(stream, itemgetter(0)):
            search, waiting = Search(), deque()
            state, step = EMPTY, 0

            def final(edits: bytes) -> Iterator[tuple]:
                nonlocal state, step
                for kind, run in groupby(edits):
                    times, kind = sum(1 for _ in run), bytes([kind])
                    while times:
                        a = b = role = None
                        done, cost = 1, COSTS[kind]
                        if kind != INSERT:
                            a, b, initial, cut = waiting[0][:4]
                            done = min(times, waiting[0][4]) if kind == DELETE else 1
                            waiting[0][4] -= done
                            if not waiting[0][4]:
                                waiting.popleft()
                        if kind == DELETE:
                            a = b = None
                        else:
                            if kind != KEEP:
                                initial = WANTED[state]
                                role = ROLES[initial]
                            if kind != INSERT:
                                cost += TRUNCATED * cut
                            state = NEXT[initial][state]
                        yield conv, step, kind.decode(), done, cost * done, role, a, b
                        step, times = step + 1, times - done

            for _, a, b, initial, copies, fault in rows:
                if fault not in ("blank", "duplicate"):
                    waiting.append([a, b, initial, fault == "truncated", 1])
                    yield from final(search.take(initial, fault == "truncated"))
                    copies -= 1
                if copies:
                    waiting.append([None, None, initial, False, copies])
                    yield from final(search.take(initial, drop=copies))
            yield from final(search.finish())

    kind = faults.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered, repair, f"conv_id {kind}, step long, edit string, times long, cost long, role string, "
                                     "a long, b long")


def repaired_turns(turns: DataFrame, edits: DataFrame, conv: str = "conv_id", role: str = "role", text: str = "text",
                   ) -> DataFrame:
    """``(conv_id, step, role, text)``: the turns that are left or new after ``edits``; ``step`` gives their order."""
    said = [F.coalesce(role, F.lit("")).alias("said_by"), F.coalesce(text, F.lit("")).alias("text")]
    rows = turns.select(F.col(conv).alias("conv_id"), *said).select(
        "conv_id", "said_by", "text", *[F.xxhash64(F.lit(lane), "said_by", "text").alias(lane) for lane in "ab"],
    ).dropDuplicates(["conv_id", "a", "b"])
    stay = edits.where(F.col("edit").isin("K", "R")).join(rows, ["conv_id", "a", "b"]).select(
        "conv_id", "step", F.coalesce("role", "said_by").alias("role"), "text")
    return stay.union(edits.where("edit = 'I'").select("conv_id", "step", "role", F.lit("")))
