"""Chat transcripts as training text that parses back to the same turns.

A turn is rendered as ``### role``, its text and ``</turn>``, each on lines of
their own. A parser reads the rendered text back; where it does not recover the
source, the text holds one of the control strings, and these are escaped with a
backslash. Text without control strings stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "### ", "\n</turn>\n"
_CONTROL = re.compile(r"\\*(?:###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")


def escape(text: str) -> str:
    """One backslash more before every control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _unrole(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered text: role, text, and where the text begins and ends in it.

    Raises ValueError where the text does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(rendered):
        head_end = rendered.find("\n", at)
        if not rendered.startswith(START, at) or head_end < 0:
            raise ValueError(f"no turn begins at {at}")
        stop = rendered.find(END, head_end + 1)
        body = rendered[head_end + 1:stop]
        if stop < 0 or any(m[0][0] != "\\" for m in _CONTROL.finditer(body)):
            raise ValueError(f"the turn at {at} is not closed")
        turns.append((_unrole(rendered[at + len(START):head_end]), unescape(body), head_end + 1, stop))
        at = stop + len(END)
    return turns


def render_turn(role: str, text: str) -> str:
    """The turn as text from which ``parse`` recovers exactly ``role`` and ``text``."""
    for body in (text, escape(text)):
        rendered = f"{START}{_role(role)}\n{body}{END}"
        try:
            if [t[:2] for t in parse(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise AssertionError("an escaped turn must parse back to its source")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered, starts, ends = [], [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
            rendered.append(render_turn(role or "", text or ""))
            learned = role == "assistant"
            ends.append(len(rendered[-1]) - len(END) if learned else 0)
            starts.append(rendered[-1].index("\n") + 1 if learned else 0)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], pa.array(rendered, pa.string()), pa.array(starts, pa.int64()),
             pa.array(ends, pa.int64())], ["conv_id", "turn", "rendered", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as ``rendered`` text with its loss mask, the characters from
    ``loss_start`` up to ``loss_end`` (both 0 where nothing is learned).

    A conversation's training text is its rendered turns one after the other, by
    ``turn``. Only assistant texts are under the mask. A null role or text counts
    as empty; repeated rows are repeated turns; other columns are left out.
    """
    return (conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
            .mapInArrow(_render, "conv_id long, turn long, rendered string, loss_start long, loss_end long"))


class _ReadBack:
    """Running digests of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, start: int, end: int) -> None:
        for role, text, _, _ in parse(rendered):
            self.turns += 1
            self.turn_hash.update(f"{role}\n{text}\n".encode())
        learned = unescape(rendered[start:end])
        self.loss_chars += len(learned)
        self.loss_hash.update(learned.encode())
        self.chars += len(rendered)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.turn_hash.hexdigest(), self.loss_chars,
                self.loss_hash.hexdigest(), self.chars)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current: _ReadBack | None = None
    for batch in batches:
        done = []
        for conv_id, rendered, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "rendered", "loss_start", "loss_end"))):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _ReadBack(conv_id)
            current.add(rendered, start, end)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), schema)], schema=schema)


def read_back(turns: DataFrame) -> DataFrame:
    """One row per conversation with what its formatted text says when parsed again.

    Turns pass in order through running digests, so a conversation of any length
    needs no more memory than one turn. Equal turn numbers go by rendered text.
    """
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
