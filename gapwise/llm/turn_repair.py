"""Repair of damaged conversations at the least cost: which turns to keep, give another role, delete or insert.

A sound conversation is a system turn, if any, then user and assistant turns in alternation, ending with the assistant's.
All that the choice of edits depends on is a conversation's *signature*, one letter for each turn: its role and its fault.
Signatures that end alike share that end, as in an automaton minimised from the end, and for each node of it (the rest of a
conversation) and each state of the grammar the least cost and the best edits are worked out once, for all conversations.

For that the signatures are dealt out by ranges of their reversed text, in order. Neighbours then share the longest ends, and a
task holds only the nodes of the signature that it is at. No conversation is held as a whole: its turns pass in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, tee
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# States of the grammar, by what the repaired turns so far end with, and the state that each role leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
WRITTEN = {"u": "user", "a": "assistant"}

# Letters of a signature: the initial of a role that the grammar knows, or o for any other; in upper case if the text breaks off;
# and a minus sign for a turn that has to go.
OTHER_ROLE, TO_DELETE = "o", "-"

SPACE = " \t\n\v\f\r"


def _expected(state: int) -> str:
    """The role that an inserted turn, or one with a new role, has in a state."""
    return "a" if state == AFTER_USER else "u"


class Node:
    """The best way to go on with the rest of a conversation, for each state of the grammar.

    For each state there is a cost, the edits up to and including the first turn of the rest, and the state after it. ``rank``
    orders the states by their whole edits as text, so that longer ones can be compared without writing them out.
    """

    __slots__ = ("cost", "step", "rank")

    def __init__(self, letter: str | None, rest: Node | None):
        best = [self._first_turn(letter, state, rest) for state in NEXT]
        for _ in range(2):  # more insertions in a row would come back to the same state
            for state in NEXT:
                cost, edits, rank, after = best[NEXT[state][_expected(state)]]
                best[state] = min(best[state], (cost + COST[INSERT], INSERT + edits, rank, after))
        whole = sorted({found[1:3] for found in best})
        self.rank = bytes(whole.index(found[1:3]) for found in best)
        self.cost = tuple(found[0] for found in best)
        self.step = tuple((edits, after) for _, edits, _, after in best)

    @staticmethod
    def _first_turn(letter: str | None, state: int, rest: Node | None) -> tuple:
        """(cost, edit, rank of what follows, state after it) for the first turn, with nothing inserted before it."""
        if letter is None:
            return (0 if state in (START, AFTER_ASSISTANT) else float("inf"), "", 0, state)
        ways = [(DELETE, state, 0)]
        if letter != TO_DELETE:
            extra = TRUNCATED_COST if letter.isupper() else 0
            ways.append((REROLE, NEXT[state][_expected(state)], extra))
            if letter.lower() in NEXT[state]:
                ways.append((KEEP, NEXT[state][letter.lower()], extra))
        return min((COST[edit] + extra + rest.cost[after], edit, rest.rank[after], after) for edit, after, extra in ways)


def best_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature; the signatures come reversed, and in order."""
    nodes, before, answer = [Node(None, None)], "", (0, "")
    for signature in signatures:
        if signature != before:
            shared = len(commonprefix([before, signature]))
            del nodes[shared + 1 :]
            for letter in signature[shared:]:
                nodes.append(Node(letter, nodes[-1]))
            edits, state = [], START
            for node in reversed(nodes):
                step, state = node.step[state]
                edits.append(step)
            before, answer = signature, (nodes[-1].cost[START], "".join(edits))
        yield answer


def initial(role: str) -> str:
    """A role's letter in a signature."""
    return role[:1] if role[:1] in ("s", "u", "a") else OTHER_ROLE


_EDITED = "conv_id bigint, cost bigint, audit string"
_DIGESTS = "conv_id bigint, repaired_sha256 string"
_SIGNED = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string"
)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's turns together and in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, rows) for each conversation, where rows pass one by one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    while some := list(islice(rows, 10_000)):
        columns = (pa.array(c, pa.int64() if kind == "bigint" else pa.string()) for c, kind in zip(zip(*some), kinds))
        yield pa.RecordBatch.from_arrays(list(columns), names)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signature of each conversation."""

    def signed() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            seen, letters, distinct, illegal = set(), [], 0, 0
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            first = last = before = None
            for _, turn, role, text in rows:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                end = text.rstrip(SPACE)[-1:]
                fault = "blank" if not end else "duplicate" if key in seen else None if end in ".!?" else "truncated"
                seen.add(key)
                letter = initial(role)
                illegal += before is not None and before + letter not in ("su", "ua", "au")
                before = letter
                if fault:
                    faults[fault] += 1
                    letter = letter.upper() if fault == "truncated" else TO_DELETE
                letters.append(letter)
            gaps = 0 if first is None else last - first + 1 - distinct
            yield conv_id, gaps, *faults.values(), illegal, "".join(letters)

    return _batches(signed(), _SIGNED)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each conversation, from reversed signatures in order."""
    ids, signatures = tee(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    edits = best_edits(signature for _, signature in signatures)
    return _batches(((conv_id, *found) for (conv_id, _), found in zip(ids, edits)), _EDITED)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each conversation's repaired turns; its first row holds the edits."""

    def digests() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            edits = next(rows)[3]
            digest = hashlib.sha256()
            for n, (role, text) in enumerate(repaired_turns(edits, ((role, text) for _, _, role, text, _ in rows))):
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), _DIGESTS)


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits leave or add."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        letter = initial(role) if edit == KEEP else _expected(state)
        yield role if edit == KEEP else WRITTEN[letter], text
        state = NEXT[state][letter]


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, from rows (conv_id, turn, role, text).

    Returns for each conversation: ``gaps``, the turn numbers missing between its first and last; ``blank``, ``duplicate`` and
    ``truncated``, its turns by the first fault that applies; ``illegal``, the neighbours whose roles may not follow each other;
    ``cost`` and ``audit``, the edits with a letter each; and ``repaired_sha256``, a digest of the repaired turns, written
    ``role:text`` with line feeds between them. Where several repairs cost the least, the one whose letters sort first is taken.

    Turns are taken in order of ``turn``, nulls first; rows of the same turn by role and text. A turn is blank without
    any character other than white space, a duplicate if its role and text came before, and truncated if its last character
    other than white space ends no sentence. A null role or text counts as a single space; rows with a null ``conv_id`` form
    a conversation; other columns are ignored; no rows give none. A conversation's turns pass through a task one by one; it keeps
    a digest and a few numbers of each.
    """
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    signed = _in_order(turns).mapInArrow(_signatures, _SIGNED).checkpoint()
    by_end = signed.select("conv_id", F.reverse("signature").alias("signature")).repartitionByRange("signature", "conv_id")
    edits = by_end.sortWithinPartitions("signature").mapInArrow(_edited, _EDITED).checkpoint()
    # A conversation's edits travel to its turns as a row of their own, which comes first.
    head = edits.select(
        "conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("part")
    )
    digests = _in_order(head.union(turns.withColumn("part", F.lit(1))), "part").mapInArrow(_repaired, _DIGESTS)
    found = signed.drop("signature")
    for more in (edits, digests):
        more = more.withColumnRenamed("conv_id", "_id")
        found = found.join(more, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return found
