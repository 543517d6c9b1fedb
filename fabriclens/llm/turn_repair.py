"""Repairing the structure of conversations.

A sound conversation is empty, or pairs of a user and an assistant turn, after
at most one system turn. Damaged ones are brought there with the cheapest edits:
keep a turn (K, free), give it the other role (R), delete it (D) or insert an
empty one (I). The roles' initials are aligned with the sound string of every
feasible length, as in a Wagner-Fischer edit distance. Strings of all lengths
share their ends, so one table over the turns and the remaining length serves
them all. A simple repair gives a first cost, and only the diagonals that can
beat it are filled (Ukkonen's band). Of equally cheap repairs, the one whose
edits read least as text is chosen.

Four faultless turns in the order user, assistant, user, assistant are kept by
every cheapest repair: whatever changes them costs more than one insertion on
either side. Conversations are therefore cut in the middle of such turns and
repaired piece by piece, which keeps long ones linear. Without such a place the
work grows with the square of a piece's turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
REPAIRED_TYPE = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string, turns array<struct<role: string, text: string>>")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_CUT = re.compile("(?<=ua)(?=ua)")
_NEVER = 1 << 28


def _simple_cost(codes: str) -> int:
    """Cost of a repair made in one go: delete what must go, give every other turn the role that is next."""
    cost, kept = 0, 0
    for code in codes:
        if code == "x":
            cost += DELETE
        else:
            cost += REROLE * (code.lower() != "ua"[kept % 2]) + TRUNCATED * code.isupper()
            kept += 1
    return cost + INSERT * (kept % 2)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, first: bool = True) -> tuple[int, str]:
    """Cost and edits for turns given as codes: a role's initial, upper case if truncated, x if it must go.

    ``first``: the turns open the conversation, so a system turn may lead.
    """
    n, known = len(codes), _simple_cost(codes)
    below, above = known // DELETE, known // INSERT + 1
    width = below + above + 1
    diagonal = np.arange(width)
    left = diagonal - below                      # remaining length less remaining turns
    rise = INSERT * diagonal
    ahead = np.where(left >= 0, INSERT * left, _NEVER)
    letters = np.full((n + 1, width), b"I")
    after_system: dict[int, np.ndarray] = {}
    for i in range(n - 1, -1, -1):
        if first and codes[i] in "sS":
            after_system[i] = ahead
        remaining = left + (n - i)
        deleted = np.append(ahead[1:], _NEVER) + DELETE
        if codes[i] == "x":
            fits, kept = np.zeros(width, bool), np.full(width, _NEVER)
        else:
            fits = (remaining % 2 == 0) == (codes[i].lower() == "u")
            fits &= codes[i].lower() in "ua"
            kept = ahead + np.where(fits, 0, REROLE) + TRUNCATED * codes[i].isupper()
            kept[remaining < 1] = _NEVER
        best = np.minimum(deleted, kept)
        best[remaining < 0] = _NEVER
        now = np.minimum.accumulate(best - rise) + rise
        inserted = np.append(_NEVER, now[:-1]) + INSERT
        letters[i] = np.select([deleted == now, inserted == now, fits], [b"D", b"I", b"K"], b"R")
        ahead = now

    def trace(i: int, length: int) -> str:
        edits = []
        while i < n or length:
            edit = letters[i, length - (n - i) + below].decode()
            edits.append(edit)
            i += edit != "I"
            length -= edit != "D"
        return "".join(edits)

    lengths = left + n
    found = [(int(ahead[k]), 0, 0, int(lengths[k])) for k in np.flatnonzero((lengths >= 0) & (lengths % 2 == 0))]
    for i, tail in after_system.items():
        rest = left + (n - i - 1)
        found += [(DELETE * i + TRUNCATED * (codes[i] == "S") + int(tail[k]), i, 1, int(rest[k]))
                  for k in np.flatnonzero((rest >= 2) & (rest % 2 == 0))]
    cost = min(found)[0]
    return cost, min("D" * i + "K" * system + trace(i + system, length)
                     for c, i, system, length in found if c == cost)


def repair(turns: list[tuple[str, str]]) -> tuple[dict[str, int], str, list[dict[str, str]]]:
    """Fault counts with the cost, the edits, and the repaired turns of one conversation in order."""
    counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
    seen, codes, before = set(), [], None
    for role, text in turns:
        bare = text.rstrip(_WHITE_SPACE)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        initial = role[:1]
        if before is not None:
            counts["illegal"] += before + initial not in ("su", "ua", "au")
        before = initial
        code = initial if initial in ROLES or initial == "s" else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    edits = []
    for k, piece in enumerate(_CUT.split("".join(codes))):
        cost, part = cheapest_edits(piece, k == 0)
        counts["cost"] += cost
        edits.append(part)
    audit = "".join(edits)
    repaired: list[dict[str, str]] = []
    rest, odd = iter(turns), (len(audit) - audit.count("D")) % 2
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else ROLES["ua"[(len(repaired) - odd) % 2]]
            repaired.append({"role": role, "text": text})
    return counts, audit, repaired


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, edits and repaired turns, see ``REPAIRED_TYPE``.

    ``turns`` has ``conv_id, turn, role, text``, where a null role or text reads as
    one space; other columns are ignored. ``conversations`` lists every ``conv_id``
    to report, also those without turns, which get zeros and no edits. Turns are in
    the order of ``turn`` (nulls first), then role and text. A turn's first fault
    counts: blank, duplicate (role and text came earlier) or truncated (does not end
    with a mark). ``gaps`` counts the numbers missing between the first and last turn.
    """
    blank = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    found = turns.select("conv_id", turn.alias("turn"))
    named = conversations.select("conv_id", F.lit(None).cast(found.schema["turn"].dataType).alias("turn"))
    whole = found.unionByName(named).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbers = F.filter(F.col("turns.turn"), F.isnotnull)
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    ready = whole.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
                         F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                counts, audit, turns = repair([tuple(turn.values()) for turn in row["turns"]])
                rows.append({"conv_id": row["conv_id"], "gaps": row["gaps"], **counts, "audit": audit, "turns": turns})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                        ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
                        ("audit", pa.string()), ("turns", pa.list_(turn_type))])
    return ready.mapInArrow(repaired, REPAIRED_TYPE)


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """The repaired turns as a checksum of their ``role:text`` lines, beside the other columns."""
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
