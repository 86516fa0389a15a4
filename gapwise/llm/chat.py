"""Chat formatting: render conversations with a template and find which characters each turn produced.

A template is a black box that turns a list of messages into one string. The conversation is rendered one turn
longer at a time, and what a turn adds to the output is its span. Where an output doesn't begin with the one before
it, the template rewrites history: its spans can't be trusted, and the row says so.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Template = Callable[[list[tuple[str, str]]], str]

START, END = "<|im_start|>", "<|im_end|>"

SCHEMA = (
    "conv_id bigint, formatted string, rewrites_history boolean, "
    "turns array<struct<role:string, start:bigint, `end`:bigint, text_start:bigint, text_end:bigint, in_loss:boolean>>"
)


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``, so nothing is ambiguous."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[tuple[str, str]]) -> str:
    """The default template: ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` for each turn."""
    return "".join(f"{START}{_escape_role(role)}\n{escape(text)}{END}\n" for role, text in messages)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that ``marked_turns`` wrote."""
    at = 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[at + len(START) : line]))
        yield role, unescape(formatted[line + 1 : end])
        at = end + len(END) + 1


def locate_turns(messages: list[tuple[str, str]], template: Template) -> tuple[str, bool, list[tuple[int, int, int, int]]]:
    """Render ``messages`` turn by turn: the output, whether history was rewritten, and the spans.

    A span holds the start and end of the turn and of its text, in code points. Two other texts in the turn's place
    show where its text begins; an empty one shows how much the template adds around it.
    """
    before, rewrites, spans = template([]) if messages else "", False, []
    for n, (role, _) in enumerate(messages, 1):
        output = template(messages[:n])
        rewrites |= not output.startswith(before)
        head = messages[: n - 1]
        a, b, empty = (template([*head, (role, text)]) for text in ("a", "b", ""))
        text_start = len(os.path.commonprefix([a[len(before) :], b[len(before) :]])) + len(before)
        spans.append((len(before), len(output), text_start, text_start + len(output) - len(empty)))
        before = output
    return before, rewrites, spans


def format_conversations(
    conversations: DataFrame, template: Template = marked_turns, loss_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One formatted row per conversation, with the span of every turn and of its text, in code points.

    ``turns`` lists the turns in order; the text spans with ``in_loss`` are what a model learns from.

    Turns go by ``turn``, null first; rows that share a turn go by role, then text, and all of them are kept. A null role or
    text is empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored. A conversation becomes
    one string, so it has to fit in a row; rendering takes time with the square of its number of turns.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                messages = [(m["role"] or "", m["text"] or "") for m in row["messages"]]
                formatted, rewrites, spans = locate_turns(messages, template)
                names = ("role", "start", "end", "text_start", "text_end", "in_loss")
                turns = [dict(zip(names, (m[0], *s, m[0] in loss_roles))) for m, s in zip(messages, spans)]
                rows.append(
                    {"conv_id": row["conv_id"], "formatted": formatted, "rewrites_history": rewrites, "turns": turns}
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    message = F.struct("turn", "role", "text")
    grouped = conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    return grouped.mapInArrow(render, SCHEMA)

