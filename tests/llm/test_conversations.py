"""Conversation repair against dynamic programming over every way to edit a conversation."""

import hashlib
import random

from demandcast.llm.conversations import Turn, cheapest_edits, conversation_digests, repair_conversations
from demandcast.llm.queries import conversation_repairs

# What may follow: state -> {initial: next state}; states are start, after system, after user, after assistant.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
GIVEN = [2, 2, 3, 2]
TURNS = "conv_id long, turn long, role string, text string, audit string, digest string"


def all_ways(turns):
    """(cost, letters) of the cheapest edits, from the best ways to finish every shorter rest."""
    never = (10**9, "")
    rest = [(0, ""), never, never, (0, "")]
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            turn, later, rest = turns[at], rest, []
            stays = 3 * turn.truncated
            for state in range(4):
                ways = [(4 + later[state][0], "D" + later[state][1])]
                if not turn.must_go:
                    to = later[GIVEN[state]]
                    ways.append((3 + stays + to[0], "R" + to[1]))
                    if turn.initial in FOLLOWS[state]:
                        to = later[FOLLOWS[state][turn.initial]]
                        ways.append((stays + to[0], "K" + to[1]))
                rest.append(min(ways))
        for _ in range(4):
            rest = [min(way, (3 + rest[GIVEN[state]][0], "I" + rest[GIVEN[state]][1])) for state, way in enumerate(rest)]
    return rest[0]


def test_search_finds_the_cheapest_edits():
    rng = random.Random(6)
    for size in [*range(9)] * 300 + [150]:
        turns = [Turn(rng.choice("suauauauax "), rng.random() < 0.15) for _ in range(size)]
        turns = [Turn(t.initial, t.must_go, not t.must_go and rng.random() < 0.2) for t in turns]
        assert cheapest_edits(turns) == all_ways(turns)


def test_reports_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),  # whole
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut o"), (2, None, "user", " \n"),  # every fault
        (3, 5, "assistant", "Alone."), (4, None, None, None), (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS).repartition(4)
    ids = spark.createDataFrame([(1,), (4,), (9,), (9,)], "conv_id long")
    report, repaired = repair_conversations(turns, ids)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "DKDK"), 3: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    found = {}
    for r in repaired.collect():
        found.setdefault(r.conv_id, []).append((r.position, r.edit, r.role, r.text))
    assert found[2] == [(0, "K", "user", "One."), (1, "K", "assistant", "cut o")]
    assert found[3] == [(0, "I", "user", ""), (1, "K", "assistant", "Alone.")]
    assert set(found) == {1, 2, 3, None}
    digest = lambda own: hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in own).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {i: digest(own) for i, own in found.items()}
    whole = {r.conv_id: r.repaired_sha256 for r in conversation_repairs(turns, ids).collect()}
    assert whole == {**{i: digest(own) for i, own in found.items()}, 4: digest([]), 9: digest([])}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "ua"[i % 2] + "x", f"Turn {i}." + "text " * (i % 7 == 0)) for i in range(3000) if i % 11]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)
    report, repaired = repair_conversations(turns)
    row = report.first()
    assert row.gaps == 272 and len(row.audit) >= len(rows)
    roles = [r.role[0] for r in repaired.orderBy("position").collect()]
    assert roles == ["u", "a"] * (len(roles) // 2)
    assert conversation_repairs(turns.where("false")).count() == 0
