"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation has an optional system turn and then user and assistant in
turn: its roles' initials read ``s?(ua)+``, or it is empty.  A conversation is
aligned, as Wagner and Fischer do with strings, to that pattern at every length
that can still be cheapest.  Cells that lie so far off the diagonal that their
insertions and deletions alone cost more than the best alignment so far are left
out, after Ukkonen.  Each alignment gives its audit, the initials of its edits;
of equally cheap ones the audit that comes first in ASCII order wins.

The edits and their costs are Keep (0), Rerole to user or assistant (3), Delete
(4) and Insert an empty user or assistant turn (3).  Blank turns and repeats of an
earlier turn must be deleted; a turn that lacks its closing mark costs 3 more
unless it is deleted.

Long conversations are aligned in blocks of turns.  After each block the best
audit is kept for each role that the conversation may end with by then, so the
work grows with the number of turns and the result is the same as in one piece.

Turns are put in order of turn number, null first; rows that share one follow by
role and text.  A null role or text counts as empty.  A row with neither only
names its conversation, which may so be listed without any turns.  Other columns
aren't read.  A conversation is returned as one row, so it has to fit into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow an initial
LEGAL = ("su", "ua", "au")
WHITE, CLOSING = " \t\n\v\f\r", ".!?"
IMPOSSIBLE = float("inf")

REPAIRED = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


class Turn(NamedTuple):
    initial: str
    fault: str  # "", "blank", "duplicate" or "truncated"

    @property
    def removed(self) -> bool:
        return self.fault in ("blank", "duplicate")


def find_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each turn ``role, text``."""
    seen, turns = set(), []
    for role, text in rows:
        words = text.rstrip(WHITE)
        if not words:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if words[-1] in CLOSING else "truncated"
        seen.add((role, text))
        turns.append(Turn(role[:1], fault))
    return turns


def _shift(places: int) -> int:
    """Least cost of ending up ``places`` further in the pattern than in the turns."""
    return INSERT * places if places > 0 else -DELETE * places


def align(turns: list[Turn], pattern: str, limit: float) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that give the turns the pattern's initials, if within ``limit``."""
    n, m = len(turns), len(pattern)
    longer = m - n
    if _shift(longer) > limit:
        return None
    slack = n + m if limit == IMPOSSIBLE else int(limit - _shift(longer)) // (INSERT + DELETE)
    left, right = min(0, longer) - slack, max(0, longer) + slack
    # costs[i][j]: from turn i and place j of the pattern to both ends.
    costs = [[IMPOSSIBLE] * (m + 2) for _ in range(n + 2)]
    costs[n][m] = 0

    def moves(i: int, j: int) -> list[tuple[str, float, int, int]]:
        """Edits at a cell in order of their initials, with what they cost to the end."""
        found = []
        wanted = pattern[j] if j < m else None
        if i < n:
            found.append(("D", DELETE + costs[i + 1][j], i + 1, j))
        if wanted in ROLES:
            found.append(("I", INSERT + costs[i][j + 1], i, j + 1))
        if i < n and wanted and not turns[i].removed:
            kept = costs[i + 1][j + 1] + (CUT_OFF if turns[i].fault else 0)
            if turns[i].initial == wanted:
                found.append(("K", kept, i + 1, j + 1))
            elif wanted in ROLES:
                found.append(("R", REROLE + kept, i + 1, j + 1))
        return found

    for i in range(n, -1, -1):
        for j in range(min(m, i + right), max(0, i + left) - 1, -1):
            if (i, j) != (n, m):
                costs[i][j] = min((cost for _, cost, _, _ in moves(i, j)), default=IMPOSSIBLE)
    if costs[0][0] > limit or costs[0][0] == IMPOSSIBLE:
        return None
    audit, i, j = "", 0, 0
    while (i, j) != (n, m):
        edit, i, j = next((edit, a, b) for edit, cost, a, b in moves(i, j) if cost == costs[i][j])
        audit += edit
    return costs[0][0], audit


def _patterns(last: str, length: int) -> Iterator[str]:
    """Initials of ``length`` turns that may follow the initial ``last``."""
    if not length:
        yield ""
        return
    for first in FOLLOWING[last]:
        rest = "au" if first == "u" else "ua"
        yield first + (rest * length)[: length - 1]


def cheapest_edits(turns: list[Turn], block: int = 24) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation."""
    reached = {"": (0, "")}  # by the last initial so far
    for begin in range(0, len(turns), block):
        some, onward = turns[begin : begin + block], {}
        ends = ("", "a") if begin + block >= len(turns) else tuple(FOLLOWING)
        staying = sum(not turn.removed for turn in some)
        least = DELETE * (len(some) - staying)
        for last, (spent, before) in reached.items():
            best: dict[str, tuple[int, str]] = {}
            for length in sorted(range(2 * len(some) + 3), key=lambda length: _shift(length - staying)):
                for pattern in _patterns(last, length):
                    end = pattern[-1:] or last
                    limit = best[end][0] if end in best else IMPOSSIBLE
                    if end in ends and least + _shift(length - staying) <= limit:
                        if found := align(some, pattern, limit):
                            best[end] = min(found, best.get(end, found))
            for end, (cost, audit) in best.items():
                total = (spent + cost, before + audit)
                onward[end] = min(total, onward.get(end, total))
        reached = onward
    return min(reached[end] for end in ("", "a") if end in reached)


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns ``role, text`` after the edits of an audit."""
    left, repaired = iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            role = ROLES["a" if repaired and repaired[-1][0][:1] == "u" else "u"]
        if edit != "D":
            repaired.append((role, text))
    return repaired


def repair(turns: list[dict]) -> tuple:
    """One conversation's :data:`REPAIRED` from its turns in order."""
    rows = [(turn["role"] or "", turn["text"] or "") for turn in turns]
    numbers = {turn["turn"] for turn in turns} - {None}
    found = find_faults(rows)
    faults = [turn.fault for turn in found]
    illegal = sum(a.initial + b.initial not in LEGAL for a, b in zip(found, found[1:]))
    cost, audit = cheapest_edits(found)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
        [{"role": role, "text": text} for role, text in apply_edits(rows, audit)],
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, what was wrong, the edits and the ``repaired`` turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other, the next three turns by their first fault.
    """
    schema = pa.schema(
        [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    )

    @F.arrow_udf(f"struct<{REPAIRED}>")
    def repaired(conversations: pa.Array) -> pa.Array:
        columns = list(zip(*(repair(turns.as_py()) for turns in conversations))) or [()] * len(schema)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], fields=list(schema))

    holds_turn = F.col("role").isNotNull() | F.col("text").isNotNull()
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(holds_turn, turn))).alias("turns"))
    return gathered.select("conv_id", repaired("turns").alias("found")).select("conv_id", "found.*")


def repair_digests(turns: DataFrame) -> DataFrame:
    """Audits of :func:`repair_conversations`, with a digest in place of the repaired turns.

    ``repaired_sha256`` is that of the lines ``role:text``, joined by line breaks.
    """
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair_conversations(turns).select(
        "*", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    ).drop("repaired")
