import hashlib
import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tesserae.llm import turn_repair

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string, turns int"


def brute_force(turns):
    """Cheapest edits, then the least audit, among all that cost no more than deleting every turn."""
    found = [(4 * len(turns), "D" * len(turns))]

    def edit(i, roles, cost, audit):
        if cost > 4 * len(turns):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            edit(i, roles + role, cost + 3, audit + "I")
        if i < len(turns):
            edit(i + 1, roles, cost + 4, audit + "D")
            if turns[i].fault not in ("blank", "duplicate"):
                kept = cost + (3 if turns[i].fault else 0)
                edit(i + 1, roles + turns[i].initial, kept, audit + "K")
                for role in "ua":
                    edit(i + 1, roles + role, kept + 3, audit + "R")

    edit(0, "", 0, "")
    return min(found)


TURNS = st.lists(
    st.builds(turn_repair.Turn, st.sampled_from("usax"), st.sampled_from(["", "", "", "truncated", "blank", "duplicate"]))
)


@settings(max_examples=150, deadline=None)
@given(TURNS.filter(lambda turns: len(turns) <= 4))
def test_repair_is_cheapest_and_first_in_order(turns):
    assert turn_repair.cheapest_edits(turns) == brute_force(turns)


@settings(max_examples=60, deadline=None)
@given(TURNS)
def test_blocks_give_the_same_repair(turns):
    whole = turn_repair.cheapest_edits(turns, block=1000)
    assert all(turn_repair.cheapest_edits(turns, block) == whole for block in (1, 2, 5))


def test_repaired_conversations(spark):
    # Made-up chats with every kind of fault.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (2, "user", "Hi!"), (2, "user", "And you?"), (5, "assistant", "Fine")],
        3: [(None, "user", " \n"), (None, None, "who?"), (4, "assistant", None)],
        4: [(None, None, None)],
        None: [(0, "assistant", "Only an answer.")],
    }
    rows = [(chat, *turn, None, None) for chat, turns in chats.items() for turn in turns]
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    shown = {row.conv_id: (*row[1:8], [tuple(turn) for turn in row.repaired]) for row in found}
    assert shown == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (3, 0, 1, 1, 2, 10, "KIKDK", [("user", "Hi!"), ("assistant", ""), ("user", "And you?"), ("assistant", "Fine")]),
        3: (0, 2, 0, 0, 1, 12, "DDD", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Only an answer.")]),
    }


def test_long_conversation_and_digest(spark):
    # Made-up: every seventh turn lost, so neighbours clash throughout; one text is very long.
    turns = [(9, i, "assistant" if i % 2 else "user", f"Line {i}.", None, None) for i in range(2000) if i % 7]
    turns[5] = (*turns[5][:3], "long " * 200_000 + ".", None, None)
    frame = spark.createDataFrame(turns, SCHEMA)
    repaired = turn_repair.repair_conversations(frame).first()
    assert [turn.role[0] for turn in repaired.repaired] == list(itertools.islice(itertools.cycle("ua"), len(repaired.repaired)))
    lines = "\n".join(f"{turn.role}:{turn.text}" for turn in repaired.repaired)
    assert turn_repair.repair_digests(frame).first().repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert turn_repair.repair_digests(frame.limit(0)).collect() == []
