"""The tree of shared beginnings and the repair of conversations, against direct computations.

All turns are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from rookery.llm import conversation_repair as repair
from rookery.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, words string"


def turns_of(spark, rows):
    """Turns with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*r, "n", "w") for r in rows], TURNS)


def conversations(rng, count, longest):
    """Conversations that often begin alike, with NULL turns, roles and texts."""
    rows = []
    for c in range(count):
        for t in range(rng.randint(1, longest)):
            said = rng.choice(["yes no.", "no", None, ""]) if rng.random() < 0.2 else "go on then"
            rows.append((c, None if t == 0 and c % 5 == 0 else t, rng.choice([None, "user"]) if c % 7 == 0 else "user", said))
    return rows


@pytest.mark.parametrize("height", [2, 3, 16])
def test_prefix_trie_equals_direct_count(spark, height):
    rows = conversations(random.Random(1), 40, 14)
    placed = trie.place_turns(turns_of(spark, rows + [(None, 0, "user", "nobody's")]))
    everyone = spark.createDataFrame([(c,) for c in range(42)], "conv_id long")
    got = trie.prefix_trie(placed, everyone, height=height)

    said = {c: [] for c in range(42)}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[c].append((role or "", text or ""))
    members = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    expected = sorted((
        min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), sum(len(x) == len(n) + 1 for x in below[n]),
        sum(len(below[x]) == 1 for x in below[n]),
        sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below[n] if x)) for n, m in members.items())
    found = got.nodes.fillna(-1, ["parent_conv_id"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert sorted(map(tuple, found.collect())) == expected
    ends = got.ends.join(got.nodes.select("node", "depth"), "node").select("conv_id", "depth").collect()
    assert {r.conv_id: r.depth for r in ends} == {c: len(t) for c, t in said.items()}


def test_turns_are_placed_in_long_conversations_and_none(spark):
    rows = [(1, t, "user", str(t)) for t in range(0, 5000, 2)] + [(1, None, "user", "first"), (1, 8, "user", "7")]
    placed = {r.text: r.place for r in trie.place_turns(turns_of(spark, rows)).collect()}
    assert placed["first"] == 1 and placed["0"] == 2 and placed["7"] == 6 and placed["8"] == 7
    assert placed["4998"] == len(rows)
    nothing = turns_of(spark, [])
    assert trie.prefix_trie(trie.place_turns(nothing)).nodes.count() == 0
    assert repair.cheapest_edits(repair.find_faults(nothing)).count() == 0


def all_edits(rows, state=repair.EMPTY, inserted=0):
    """Every way, with its cost, to edit ``(initial, truncated, must go)`` rows into a whole conversation."""
    if not rows and state in (repair.EMPTY, repair.PAIRS):
        yield 0, ""
    if inserted < 2:
        for cost, edits in all_edits(rows, repair.NEXT[repair.WANTED[state]][state], inserted + 1):
            yield cost + 3, "I" + edits
    if rows:
        (initial, cut, gone), rest = rows[0], rows[1:]
        for cost, edits in all_edits(rest, state):
            yield cost + 4, "D" + edits
        if not gone and state in repair.NEXT.get(initial, ()):
            for cost, edits in all_edits(rest, repair.NEXT[initial][state]):
                yield cost + 3 * cut, "K" + edits
        if not gone:
            for cost, edits in all_edits(rest, repair.NEXT[repair.WANTED[state]][state]):
                yield cost + 3 + 3 * cut, "R" + edits


def test_search_finds_the_cheapest_and_least_edits():
    rng = random.Random(2)
    for _ in range(300):
        rows = [(rng.choice("suauax"), rng.random() < .2, rng.random() < .2) for _ in range(rng.randint(0, 5))]
        search = repair.Search()
        edits = b"".join(search.take(i, cut, int(gone)) for i, cut, gone in rows) + search.finish()
        assert edits.decode() == min(all_edits(rows))[1], rows


@pytest.mark.parametrize("roles", ["ua", "a", "x", "uua"])
def test_search_holds_few_edits_of_a_long_conversation(roles):
    search, done = repair.Search(), 0
    for i in range(5000):
        done += len(search.take(roles[i % len(roles)]))
    stretches = set()
    for survivor in search.best.values():
        at = survivor.edits
        while at is not None:
            stretches.add(id(at))
            at = at.before
    assert len(stretches) < 2 * repair.TIDY_EVERY
    assert done + len(search.finish()) >= 5000


def test_repair_of_damaged_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 1, "assistant", "So."),
        (3, None, "assistant", "So."), (3, 4, "user", None),
        (4, 0, None, "Why?"), (4, 1, "assistant", "cut of"),
        (None, 0, "user", "nobody's")]
    turns = turns_of(spark, rows)
    faults = repair.find_faults(turns)
    assert faults.where("conv_id = 2").agg(F.sum("illegal"), F.sum("copies")).first()[:] == (2, 4)
    assert {r.conv_id: r.fault for r in faults.where("fault is not null").collect()} == {3: "blank", 4: "truncated"}
    edits = repair.cheapest_edits(faults)
    script = {}
    for r in sorted(edits.collect(), key=lambda r: (r.conv_id, r.step)):
        script[r.conv_id] = script.get(r.conv_id, "") + r.edit * r.times
    assert script == {1: "KKK", 2: "KDDK", 3: "IKD", 4: "RK"}
    left = repair.repaired_turns(turns, edits).where("conv_id > 2").orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.role, r.text) for r in left] == [
        (3, "user", ""), (3, "assistant", "So."), (4, "user", "Why?"), (4, "assistant", "cut of")]
