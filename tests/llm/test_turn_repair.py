"""Repair of conversations against a search of all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from gapwise.llm import turn_repair
from gapwise.llm.turn_repair import best_edits, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and the first edits of that cost, by trying edits in order of cost; turns are (role initial, fault)."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        written = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, written))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault != "gone":
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, written))
                if role in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    sample = sorted({"".join(rng.choices("suaoSUAO-ua", k=rng.randint(0, 6))) for _ in range(800)})
    for signature, found in zip(sample, best_edits(iter(sample))):
        turns = [(c.lower(), "gone" if c == "-" else "truncated" if c.isupper() else None) for c in reversed(signature)]
        assert found == cheapest(turns), signature


def test_shared_ends_are_worked_out_once(monkeypatch):
    made = []
    real = turn_repair.Node
    monkeypatch.setattr(turn_repair, "Node", lambda letter, rest: made.append(letter) or real(letter, rest))
    ends = sorted([f"{'au' * 50}{first}" for first in ("", "s", "a", "S")] * 1000)
    assert len(list(best_edits(iter(ends)))) == 4000
    assert len(made) == 1 + 100 + 3


def test_conversations_with_faults(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 4, "assistant", " \n"),
        (3, None, None, None), (3, 2, "assistant", "It breaks"), (3, 2, "assistant", "It breaks"),
        (None, 5, "tool", "Done. "),
    ]
    rows += [(4, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3000)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int").repartition(4)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(table).collect()}

    def digest(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 0, 1, 11, "KDDI", digest("user:Hi!", "assistant:")),
        3: (0, 1, 1, 1, 2, 12, "DDD", digest()),
        None: (0, 0, 0, 0, 0, 4, "D", digest()),
        4: (0, 0, 0, 0, 0, 0, "K" * 3000, digest(*(f"{r[2]}:{r[3]}" for r in rows if r[0] == 4))),
    }
    assert repair_conversations(table.limit(0)).count() == 0
