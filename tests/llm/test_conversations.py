"""Repairs of conversations against a search through all edits. All turns are made up for the tests."""

import random
import re
from itertools import product

from pyspark.sql import functions as F

from sparkbars.llm.conversation_repair import best_edits, repair, repair_conversations
from sparkbars.llm.jobs import conversation_repairs


def every_repair(initials, faults, most_inserted=3):
    """The best of all ways to edit each turn and insert turns around it."""
    best = None
    edits = [["D"] if fault == "d" else ["K", "Ru", "Ra", "D"] for fault in faults]
    gaps = [[g for n in range(most_inserted + 1) for g in product("ua", repeat=n)] for _ in range(len(initials) + 1)]
    for chosen in product(*edits):
        for inserted in product(*gaps):
            if sum(map(len, inserted)) > most_inserted:
                continue
            roles, audit, cost = "".join(inserted[0]), "I" * len(inserted[0]), 5 * sum(map(len, inserted))
            for edit, initial, fault, gap in zip(chosen, initials, faults, inserted[1:]):
                roles += {"K": initial, "D": ""}.get(edit, edit[1:]) + "".join(gap)
                audit += edit[0] + "I" * len(gap)
                cost += {"K": 0, "R": 1, "D": 2}[edit[0]] + 5 * (fault == "t" and edit != "D")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_best_edits_equal_a_search_through_all():
    draw = random.Random(4)
    for n in (0, 1, 2, 3, 3, 3, 4, 4, 4, 4) * 4:
        initials, faults = "".join(draw.choices("suuaa-", k=n)), "".join(draw.choices("---td", k=n))
        assert best_edits(initials, faults) == every_repair(initials, faults, 2 if n > 3 else 3), (initials, faults)


def test_long_conversations():
    cost, audit, turns = repair("s" + "ua" * 3000 + "u", "-" * 6002)
    assert (cost, audit) == (2, "K" * 6001 + "D") and len(turns) == 6001
    cost, audit, turns = repair("u" * 3000, "-" * 3000)
    assert cost == 1500 and [role for _, role in turns][:4] == [None, "assistant", None, "assistant"]


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "How are you?"), (1, 1, "assistant", "Well."), (1, 1, "assistant", "Well."), (1, 4, "user", " \t"),
        (2, None, "system", "Be kind."), (2, 1, "user", "Hello there"), (2, 2, "user", "Hello!"), (2, 3, None, "Hi."),
        (3, 7, "assistant", None), (None, 1, "assistant", "Yes."), (None, 2, "assistant", "Yes!"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    conversations, after = repair_conversations(turns.repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in conversations.collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 4, "KKDD"),
        2: (0, 0, 0, 1, 2, 3, "KDKR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    texts = {}
    for r in after.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["system:Be kind.", "user:Hello!", "assistant:Hi."] and texts[None] == ["user:Yes.", "assistant:Yes!"] and 3 not in texts
    expected = {i: F.sha2(F.lit("\n".join(texts.get(i, []))), 256) for i in found}
    digests = spark.range(1).select(*(value.alias(str(i)) for i, value in expected.items())).first().asDict()
    assert {str(r.conv_id): r.repaired_sha256 for r in conversation_repairs(turns).collect()} == digests
    assert conversation_repairs(turns.limit(0)).collect() == []
