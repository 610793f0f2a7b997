"""Rebuild conversations from event logs and render them for training.

A log holds what a chat service recorded: streamed deltas, edits and
regenerations.  The log is partitioned by conversation and sorted by sequence
number, so each conversation streams through one task that keeps only its
current messages.  Every turn is then wrapped in markers, and marker strings
inside texts are escaped so that they can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates: after the first character, an
# escaped one has a backslash that a plain one lacks.
_TAILS = r"(?=\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(?=\\*{_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*{_TAILS})")

FORMATTED = "conv_id long, formatted string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and the character spans of assistant texts."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        role = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{START}{role}\n", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += head, body, END, "\n"
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        role, text = part.removeprefix(START).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` of every conversation in an event log.

    ``events (conv_id, seq, message, role, kind, text)``: a ``delta`` adds text
    to its message, an ``edit`` replaces the text, a ``regenerate`` empties it
    for a new answer; other kinds change nothing.  Messages are rendered in the
    order of their number.  ``loss`` has the character spans a model learns
    from: each assistant text, without markers.  An event repeated under the
    same sequence number counts once.  A null text or role is empty; events
    without a conversation are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, messages = None, None, {}

        def finished() -> pa.RecordBatch:
            formatted, loss = render([tuple(messages[m]) for m in sorted(messages)])
            types = (pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [pa.array([v], t) for v, t in zip((current, formatted, loss), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss"])

        for batch in batches:
            for conv, seq, message, role, kind, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                if conv != current:
                    if current is not None:
                        yield finished()
                    current, last, messages = conv, None, {}
                if seq is not None and seq == last:
                    continue
                last = seq
                entry = messages.setdefault(-1 if message is None else message, ["", ""])
                entry[0] = role or ""
                if kind == "delta":
                    entry[1] += text or ""
                elif kind in ("edit", "regenerate"):
                    entry[1] = text or "" if kind == "edit" else ""
        if current is not None:
            yield finished()

    return (
        events.where("conv_id is not null")
        .select(
            F.col("conv_id").cast("long"),
            F.col("seq").cast("long"),
            F.col("message").cast("long"),
            "role",
            "kind",
            "text",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq")
        .mapInArrow(run, FORMATTED)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn count and digests of every conversation, read back from its
    formatted text: ``turns_sha256`` over each role and text with a new line
    after either, ``loss_sha256`` over all text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_back(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [sha256(t.encode()).hexdigest() for t in (whole, learned)]
                rows.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * len(names)
            types = [pa.string() if "sha" in n else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )
