"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from llm import queries, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, position string, fault string"
SOUND, OPENING = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def searched(marks: str) -> tuple[int, str]:
    """The cheapest edits, the first in ASCII order, by trying them in order of cost."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(marks) and SOUND.match(roles):
            return cost, letters
        ways = [(5, "I", at, role) for role in "ua"]
        if at < len(marks):
            mark, extra = marks[at], 5 if marks[at].isupper() else 0
            ways.append((2, "D", at + 1, ""))
            if mark != "x":
                ways += [(1 + extra, "R", at + 1, role) for role in "ua"]
                ways += [(extra, "K", at + 1, mark.lower())]
        for paid, letter, after, role in ways:
            if OPENING.match(roles + role):
                heapq.heappush(waiting, (cost + paid, letters + letter, after, roles + role))


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(1)
    for size in range(9):
        for _ in range(60):
            runs = "".join(c * rng.randint(1, 5) for c in rng.choices("suaSUAoOx", k=size + 1))
            for marks in (runs[:size], "".join(rng.choices("suaSUAoOx", k=size))):
                assert turn_repair.cheapest_edits(marks) == searched(marks)


def test_long_runs_are_crossed_in_blocks():
    cost, audit = turn_repair.cheapest_edits("u" * 200_001 + "x" * 100_000)
    assert (cost, len(audit), audit.count("R")) == (100_000 + 2 + 200_000, 300_001, 100_000)


def test_faults_edits_and_repaired_text(spark):
    turns = [
        (1, None, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"),
        (1, 5, "user", " \t"), (1, 6, "user", "Cut off he"), (1, 7, "user", "Why?"), (1, 8, "user", "So it is."),
        (2, 1, None, None), (3, 1, "tool", "Result."), (3, 2, "assistant", "Done."),
    ]
    df = spark.createDataFrame([(*t, "own", "own") for t in turns], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in queries.repaired_conversations(df, ids).collect()}
    whole = "system:Be brief.\nuser:Hello.\nassistant:Hi!\nuser:Why?\nassistant:So it is."
    assert tuple(found[1])[1:] == (2, 1, 1, 1, 4, 7, "KKKDDDKR", hashlib.sha256(whole.encode()).hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 2, "D", nothing)
    assert tuple(found[3])[1:7] == (0, 0, 0, 0, 1, 1) and found[3].audit == "RK"
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert queries.repaired_conversations(df.limit(0), ids.limit(0)).count() == 0


def test_turns_without_a_conversation_id_are_repaired_together(spark):
    df = spark.createDataFrame([(None, 1, "user", "A.", "", ""), (None, 2, "user", "B.", "", "")], SCHEMA)
    faults = turn_repair.with_faults(df)
    repaired = turn_repair.repairs(faults)
    rows = turn_repair.repaired_turns(faults, repaired).orderBy("turn").collect()
    assert [(r.role, r.text) for r in rows] == [("user", "A."), ("assistant", "B.")]
