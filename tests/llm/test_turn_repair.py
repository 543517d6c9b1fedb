"""Repairs of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from fabriclens.llm import turn_repair

STEPS = {"start": ("u", "user"), "system": ("u", "user"), "user": ("a", "assistant"), "assistant": ("u", "user")}


def best_edits(codes: str) -> tuple[int, str]:
    """Cheapest edits, least as text, found by trying every one; up to three insertions in a row."""
    @lru_cache(None)
    def go(i: int, after: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(codes) and after in ("start", "assistant") else []
        wanted, reached = STEPS[after]
        steps = [(2, "I", i, reached, inserted + 1)] if inserted < 3 else []
        if i < len(codes):
            steps.append((3, "D", i + 1, after, 0))
            code = codes[i]
            if code != "x":
                extra = int(code.isupper())
                if code in "sS" and after == "start":
                    steps.append((extra, "K", i + 1, "system", 0))
                same = code.lower() == wanted
                steps.append((extra + 2 * (not same), "K" if same else "R", i + 1, reached, 0))
        for cost, edit, *state in steps:
            more, rest = go(*state)
            found.append((cost + more, edit + rest))
        return min(found, default=(10**6, ""))
    return go(0, "start", 0)


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest(seed):
    rng = random.Random(seed)
    for _ in range(400):
        sound = "s" * rng.randint(0, 1) + "ua" * rng.randint(0, 9)
        codes = "".join(c if rng.random() < 0.8 else rng.choice("suaoSUAOx") for c in sound)
        assert turn_repair.cheapest_edits(codes) == best_edits(codes)
        pieces = [turn_repair.cheapest_edits(p, k == 0) for k, p in enumerate(turn_repair._CUT.split(codes))]
        assert (sum(p[0] for p in pieces), "".join(p[1] for p in pieces)) == best_edits(codes)


def test_conversations_of_every_kind(spark):
    # Made-up turns with damage of every kind.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 4, "assistant", "Yes"), (1, None, "system", "Be kind!"),
            (2, 7, "user", " \n"), (3, 1, None, None), (3, 2, "tool", "Out."), (5, 0, "user", "A?"), (5, 0, "user", "A?"),
            (None, 3, "user", "Who?")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id bigint")
    repaired = turn_repair.repair_conversations(turns, ids)
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.digest_repaired(repaired).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKKD", sha("system:Be kind!\nuser:Hi.\nassistant:Yes")),
        2: (0, 1, 0, 0, 0, 3, "D", sha("")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        5: (0, 0, 1, 0, 1, 5, "KDI", sha("user:A?\nassistant:")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Who?\nassistant:")),
    }


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert turn_repair.repair_conversations(none, none).isEmpty()
