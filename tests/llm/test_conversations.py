"""Conversation repair against a search through all edits, and on odd rows."""

import random
import re
from itertools import product

from spark_support import spark

from pricelake.llm.conversations import apply_edits, cheapest_edits, find_faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """(cost, audit, repaired) of all repairs with at most two inserts in a row."""
    seen, options = [], []
    for role, text in turns:
        bare = text.strip()
        lost = not bare or (role, text) in seen
        cut = 0 if lost or bare[-1] in ".!?" else 1
        seen.append((role, text))
        options.append([("D", 3, None)] + ([] if lost else [("K", cut, (role, text)), *(("R", 2 + cut, (r, text)) for r in ("user", "assistant"))]))
    inserts = [()] + [(r,) for r in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    for edits in product(*options):
        for gaps in product(inserts, repeat=len(turns) + 1):
            cost = sum(e[1] for e in edits) + 2 * sum(map(len, gaps))
            audit, repaired = "I" * len(gaps[0]), [(r, "") for r in gaps[0]]
            for (letter, _, turn), gap in zip(edits, gaps[1:], strict=True):
                audit += letter + "I" * len(gap)
                repaired += ([turn] if turn else []) + [(r, "") for r in gap]
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in repaired)):
                yield cost, audit, repaired


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(5)
    texts = ["Yes.", "Why?", "And then", " ", "No!\n"]  # made-up turns
    for _ in range(150):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(4))]
        judged = find_faults(turns)
        cost, audit = cheapest_edits(judged)
        best = min(every_repair(turns))
        assert (cost, audit, [(t["role"], t["text"]) for t in apply_edits(judged, audit)]) == best


def test_long_conversations_settle_as_they_are_read(monkeypatch):
    rng = random.Random(1)
    turns = find_faults((rng.choice(["user", "assistant", "system"]), f"{k}" + rng.choice([".", ""])) for k in range(3000))
    whole = cheapest_edits(turns)
    monkeypatch.setattr("pricelake.llm.conversations.SETTLE_EDITS", 5)
    assert cheapest_edits(turns) == whole


def test_conversations_of_a_table(spark):
    rows = [  # made-up chats
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 4, "user", "Well?"), (2, 4, "user", "Well?"), (2, 1, "assistant", "Oh"), (2, None, None, "x."),
        (3, None, "user", None), (None, 1, "assistant", "Lost."),
        *((4, k, ("user", "assistant")[k % 2], "long " * 50_000 + f"{k}.") for k in range(6)),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(table.repartition(4)).collect()}
    assert found.keys() == {1, 2, 3, 4, None}
    assert (found[1].cost, found[1].audit, len(found[1].turns)) == (0, "KKK", 3)
    second = found[2]  # " ", assistant, user, user
    assert (second.gaps, second.blank, second.duplicate, second.truncated, second.illegal) == (2, 0, 1, 1, 2)
    assert (second.cost, second.audit) == min(e[:2] for e in every_repair([(" ", "x."), ("assistant", "Oh"), ("user", "Well?"), ("user", "Well?")]))
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit, found[3].turns) == (0, 1, 3, "D", [])
    assert (found[None].cost, found[None].audit) == (2, "IK")
    assert [t.text[-2:] for t in found[4].turns] == [f"{k}." for k in range(6)]
    assert repair_conversations(table.limit(0)).collect() == []
