"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn.  The cheapest edits that make one sound
are found by dynamic programming over four states: what the last turn kept was.
One turn's effect on the costs is a 4 by 4 matrix, and turns in a row combine
by the min-plus product.  Equal neighbours form a run, and a run is crossed with
cached powers of its matrix for 1, 2, 4, ... turns.  The edits are then read off
from the first turn on, again by whole cached blocks.

The search sees one character for each turn, never its text.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
#: Cost of a turn that stays although it is cut off.
TRUNCATED_COST = 5
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
#: Marks of sound turns by their role's first character, in upper case if cut off; other roles and turns that must go.
OTHER, GONE = "o", "x"
#: State after a turn of each role, from the states that may come before it.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, OTHER: {}}
#: State after a turn whose role may be chosen.
_CHOSEN = [USER, USER, ASSISTANT, USER]
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost to end from each state, with turns inserted where the last pair is open.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

Vector = tuple[int, ...]


def _edits(mark: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn: the edit's letter, its cost and the next state, by letter."""
    found = [("D", DELETE_COST, state)]
    if mark != GONE:
        extra = TRUNCATED_COST if mark.isupper() else 0
        if (after := _KEPT[mark.lower()].get(state)) is not None:
            found.append(("K", extra, after))
        found.append(("R", REROLE_COST + extra, _CHOSEN[state]))
    return found


@lru_cache
def power(mark: str, k: int) -> tuple[Vector, ...]:
    """Least cost of 2 ** k turns with the same mark, from each state to each."""
    if k:
        half = power(mark, k - 1)
        return tuple(tuple(min(a + half[m][to] for m, a in enumerate(row)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, paid = [NEVER] * 4, 0
        for _ in range(4):  # with 0 to 3 turns inserted before it
            for _, cost, after in _edits(mark, state):
                row[after] = min(row[after], paid + cost)
            state, paid = _CHOSEN[state], paid + INSERT_COST
        rows.append(tuple(row))
    return tuple(rows)


def _before(mark: str, k: int, rest: Vector) -> Vector:
    """Cost from before 2 ** k turns to the end, given that from after them."""
    return tuple(min(a + b for a, b in zip(row, rest)) for row in power(mark, k))


@lru_cache(1 << 14)
def _read_off(mark: str, k: int, state: int, rest: Vector) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of 2 ** k turns, and the state after them."""
    if k:
        first, state = _read_off(mark, k - 1, state, _level(_before(mark, k - 1, rest)))
        second, state = _read_off(mark, k - 1, state, rest)
        return first + second, state
    letters, here = "", _before(mark, 0, rest)
    while True:
        ways = [*_edits(mark, state), ("I", INSERT_COST, _CHOSEN[state])]
        fits = [(x, after) for x, cost, after in ways if cost + (here if x == "I" else rest)[after] == here[state]]
        letter, state = min(fits)
        letters += letter
        if letter != "I":
            return letters, state


def _level(costs: Vector) -> Vector:
    """Costs less the least one; choices depend on differences only, so few distinct vectors occur."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(marks: str) -> tuple[int, str]:
    """The least cost of a sound conversation, and the edits' letters: keep, rerole, delete, insert.

    Of several cheapest rows of letters the first in ASCII order is taken.
    """
    blocks, rest = [], _END
    for mark, run in reversed([(mark, sum(1 for _ in run)) for mark, run in groupby(marks)]):
        for k in range(run.bit_length()):
            if run >> k & 1:
                blocks.append((mark, k, _level(rest)))
                rest = _before(mark, k, rest)
    letters, state = [], START
    for mark, k, after in reversed(blocks):
        found, state = _read_off(mark, k, state, after)
        letters.append(found)
    return rest[START], "".join(letters) + "I" * (_END[state] // INSERT_COST)


def _steps(marks: str, audit: str) -> list[tuple[str, int | None, str | None]]:
    """Each edit that leaves a turn: its letter, the turn's position and its new role, if it gets one."""
    found, at, state = [], 0, START
    for letter in audit:
        mark = GONE if letter == "I" else marks[at].lower()
        if letter != "I":
            at += 1
        if letter != "D":
            state = _KEPT[mark][state] if letter == "K" else _CHOSEN[state]
            found.append((letter, None if letter == "I" else at, None if letter == "K" else _ROLES[state]))
    return found


def _repaired(marks: Column) -> Column:
    @F.pandas_udf("struct<cost:long,audit:string,steps:array<struct<edit:string,position:int,role:string>>>")
    def found(column: pd.Series) -> pd.DataFrame:
        rows = []
        for own in column:
            cost, audit = cheapest_edits(own)
            rows.append((cost, audit, [dict(zip(("edit", "position", "role"), s)) for s in _steps(own, audit)]))
        return pd.DataFrame(rows, columns=["cost", "audit", "steps"])

    return found(marks)


def _marks_in_order(mark: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", mark))), lambda s: s["mark"]), "")


def with_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name each one's first fault.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are dropped.  Turns are ordered by ``turn``, nulls first, then by role and
    text.  A ``fault`` is ``blank`` (no text but white space), ``duplicate``
    (role and text occur earlier), ``truncated`` (the text doesn't end in
    ``.``, ``!`` or ``?``) or null.  A null role or text counts as empty.
    Turns without a ``conv_id`` form one conversation.
    """
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    numbered = given.withColumns({"position": F.row_number().over(order), "before": F.lag(initial).over(order)})
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
    )
    legal = F.concat("before", initial).isin("su", "ua", "au")
    return numbered.withColumns({"fault": fault, "illegal": F.col("before").isNotNull() & ~legal}).drop("before")


def repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation of ``with_faults``: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault;
    ``illegal`` the neighbours whose roles can't follow each other.  ``cost``,
    ``audit`` and ``steps`` describe the repair: one letter for each edit, and
    the turns that are left with their positions and new roles.  Blank and
    repeated turns always go.  An empty table has no rows.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        _marks_in_order(mark.otherwise(known).alias("mark")).alias("marks"),
    )
    return found.withColumn("repair", _repaired(F.col("marks"))).select("*", "repair.*").drop("marks", "repair")


def repaired_turns(faults: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns after the edits of ``repairs``: ``conv_id``, ``turn`` from 1, ``role`` and ``text``.

    Inserted turns have an empty text.  Texts are joined to their edits by
    conversation and position, so a long conversation is spread over tasks.
    """
    steps = repaired.select("conv_id", F.posexplode("steps").alias("turn", "step"))
    steps = steps.select("conv_id", (F.col("turn") + 1).alias("turn"), "step.position", F.col("step.role").alias("new_role"))
    texts = faults.select(F.col("conv_id").alias("own_id"), F.col("position").alias("own"), "role", "text")
    joined = steps.join(texts, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("position") == F.col("own")), "left")
    return joined.select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
