"""Repair conversations so that roles take turns, at the least cost.

A whole conversation has an optional system turn and then pairs of a user and an assistant turn, or nothing at all. Edits of
single turns are the axioms of a deduction: each takes a conversation from one state to another. Derivations of neighbouring
stretches are joined in pairs until one covers the whole conversation. An agenda gives out derivations by their cost, then
their length, then their edits in the order of letters. Joining never makes a derivation come earlier than its parts, so the
first one of the whole conversation that ends in a complete state is the best.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import stored

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role has this initial, by the state before it.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = START, ASSISTANT
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added for a turn that breaks off and stays.
BROKEN_OFF = 5
WHITE_SPACE = " \t\n\v\f\r"


@lru_cache(None)  # there are few kinds of turns
def _edits(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The best edit of one turn between any two states, with turns inserted before it; the end has no initial."""
    agenda = []
    for before in range(4):
        agenda.append((DELETE, "D", before, before) if initial else (KEEP, "", before, before))
        if initial and fault != "d":
            more = BROKEN_OFF if fault == "t" else 0
            for cost, name, roles in ((KEEP, "K", initial), (REROLE, "R", "ua")):
                agenda += [(cost + more, name, before, NEXT[before, role]) for role in roles if (before, role) in NEXT]
    heapify(agenda)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, name, before, after = heappop(agenda)
        if (before, after) not in best:
            best[before, after] = cost, name
            for (state, role), to in NEXT.items():
                if to == before and role in ROLES:
                    heappush(agenda, (cost + INSERT, "I" + name, state, after))
    return best


def best_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair, and the initials of its edits; of equally cheap ones, the first in the order of letters.

    There is a character for each turn: the initial of its role in `initials`, and in `faults` a `d` if it must go and a `t`
    if it breaks off.
    """
    turns = [*zip(initials, faults), ("", "")]
    agenda = [
        (cost, 1, name, i, before, after)
        for i, (initial, fault) in enumerate(turns)
        for (before, after), (cost, name) in _edits(initial, fault).items()
        if i or before == START
    ]
    parents, level, n = {}, list(range(len(turns))), len(turns)
    while len(level) > 1:
        above = []
        for left, right in zip(level[::2], level[1::2]):
            parents[left], parents[right] = (n, right, True), (n, left, False)
            above.append(n)
            n += 1
        level = above + level[len(above) * 2 :]
    heapify(agenda)
    known: list[dict[tuple[int, int], tuple[int, int, str]]] = [{} for _ in range(n)]
    while True:
        cost, width, names, stretch, before, after = heappop(agenda)
        if (before, after) in known[stretch]:
            continue
        known[stretch][before, after] = cost, width, names
        if stretch not in parents:
            if before == START and after in COMPLETE:
                return cost, names
            continue
        whole, beside, is_left = parents[stretch]
        for (start, end), (other_cost, other_width, other_names) in known[beside].items():
            if is_left and start == after:
                heappush(agenda, (cost + other_cost, width + other_width, names + other_names, whole, before, end))
            elif not is_left and end == before:
                heappush(agenda, (cost + other_cost, width + other_width, other_names + names, whole, start, after))


_remembered = lru_cache(50_000)(best_edits)


def repair(initials: str, faults: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost and edits of the best repair, and its turns: the place of each in the conversation, and its new role if any."""
    cost, names = (_remembered if len(initials) < 100 else best_edits)(initials, faults)
    turns, state, at = [], START, 0
    for name in names:
        if name == "K":
            turns.append((at, None))
            state = NEXT[state, initials[at]]
        elif name != "D":
            role = "a" if state == USER else "u"
            turns.append((None if name == "I" else at, ROLES[role]))
            state = NEXT[state, role]
        at += name != "I"
    return cost, names, turns


class Repaired(NamedTuple):
    """`conversations` has a row for each conversation, `turns` one for each turn after the repair."""

    conversations: DataFrame
    turns: DataFrame


def _number(fault: str) -> Column:
    return F.size(F.filter("found", lambda turn: turn["fault"] == fault)).cast("long").alias(fault)


def repair_conversations(turns: DataFrame) -> Repaired:
    """Find the faults of conversations (`conv_id`, `turn`, `role`, `text`), and repair them at the least cost.

    Turns are ordered by `turn` (null first), then role and text. The first of these faults counts: `blank` (nothing but white
    space), `duplicate` (role and text of an earlier turn), `truncated` (not ending in `.`, `!` or `?`). Blank and duplicate
    turns must be deleted (2); truncated ones may stay (5). A turn may become one of the user or the assistant (1), or be
    inserted without text (5). Roles count by their initials; others than s, u and a have no place and must change.

    `conversations` has `conv_id`, the number of each fault, `gaps` in the numbers of turns, `illegal` neighbours, `cost` and
    `audit`, the initials of the edits in order (Keep, Rerole, Delete, Insert). `turns` has `conv_id`, `place` from 0 on,
    `role` and `text`. Null roles and texts count as empty, and turns without a `conv_id` as one conversation. Other columns
    are left out.

    Turns are sorted in ranges, so a long conversation is spread over many tasks with its texts. Only a few bytes of each
    turn are gathered by conversation, as `audit` is.
    """
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartitionByRange("conv_id", "turn")
    ordered = stored(ordered.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("id", F.monotonically_increasing_id()))

    words = F.rtrim("text", F.lit(WHITE_SPACE))
    same = F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))
    ends = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    seen = ordered.select("conv_id", "turn", "id", F.left("role", F.lit(1)).alias("initial"), ends.alias("ends"), same.alias("same"))
    copies = seen.groupBy("conv_id", "same").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = copies.select(F.col("conv_id").alias("of"), F.col("same").alias("copied"), "first")
    judged = seen.join(copies, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("copied")), "left")
    fault = F.when(F.col("ends") == "blank", "blank").when(F.col("id") > F.col("first"), "duplicate").otherwise(F.col("ends"))
    found = judged.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("id", "turn", "initial", fault.alias("fault")))).alias("found"))

    initials = F.transform("found", lambda turn: F.when(turn["initial"].isin("s", "u", "a"), turn["initial"]).otherwise("-"))
    marks = F.transform("found", lambda turn: F.when(turn["fault"].isin("blank", "duplicate"), "d").when(turn["fault"] == "truncated", "t").otherwise("-"))
    numbers = F.filter(F.transform("found", lambda turn: turn["turn"]), lambda number: number.isNotNull())
    gaps = F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers")), F.lit(0))
    pairs = F.transform("initials", lambda initial, i: F.concat(F.when(i > 0, F.get("initials", i - 1)), initial))
    plan = F.udf(repair, "cost long, audit string, turns array<struct<at int, role string>>", useArrow=True)
    planned = found.withColumns({"initials": initials, "numbers": numbers}).select(
        "conv_id",
        gaps.cast("long").alias("gaps"),
        *map(_number, ("blank", "duplicate", "truncated")),
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        plan(F.array_join("initials", ""), F.array_join(marks, "")).alias("plan"),
        F.transform("found", lambda turn: turn["id"]).alias("ids"),
    )
    planned = stored(planned)

    kept = planned.select("conv_id", "ids", F.posexplode("plan.turns").alias("place", "kept"))
    kept = kept.select("conv_id", "place", F.get("ids", F.col("kept.at")).alias("id"), F.col("kept.role").alias("new_role"))
    after = kept.join(ordered.select("id", "role", "text"), "id", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(planned.select("*", "plan.cost", "plan.audit").drop("plan", "ids"), after)
