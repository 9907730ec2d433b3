"""Chat formatting with a finite-state machine over roles.

A template declares, per role, the marks around a turn, whether its text counts
for the training loss and which roles may follow. The formatter walks each
conversation turn by turn and emits segments of text with a loss flag. Texts
are escaped, so a control string typed by a user can't end a turn, and the
formatted text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    """How a role's turn is written: marks before and after the text, its part in the loss, the roles that may follow."""

    before: str
    after: str
    loss: bool
    then: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Turns by role, the roles that may begin, and the marks around the name and text of any other role."""

    first: tuple[str, ...]
    turns: dict[str, Turn]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = [m for t in self.turns.values() for m in (t.before, t.after)] + list(self.other)
        if len({t.before for t in self.turns.values()}) < len(self.turns) or "" in marks or any("\\" in m for m in marks):
            raise ValueError("marks must not be empty or hold a backslash, and each role needs its own first mark")
        if any(m[:k] == m[-k:] for m in marks for k in range(1, len(m))):
            raise ValueError("a mark must not begin as it ends")
        object.__setattr__(self, "controls", tuple(sorted(set(marks), key=lambda m: (-len(m), m))))

    def escape(self, text: str) -> str:
        """The text with a backslash before each backslash, and inside each control string after its first character."""
        text = text.replace("\\", "\\\\")
        return re.sub("|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in self.controls), r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def allowed(self, state: str, role: str) -> bool:
        """Whether ``role`` may speak after ``state`` (the last role, or ``START``)."""
        return role in (self.first if state == START else self.turns[state].then if state in self.turns else self.first)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as segments with their loss flags."""
        turn = self.turns.get(role)
        if turn:
            return [(turn.before, False), (self.escape(text), turn.loss), (turn.after, False)]
        opening, named, closing = self.other
        return [(opening + self.escape(role) + named, False), (self.escape(text), False), (closing, False)]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        at = 0

        def until(mark: str) -> str:
            nonlocal at
            end = formatted.index(mark, at)
            body, at = formatted[at:end], end + len(mark)
            return self.unescape(body)

        while at < len(formatted):
            role = max((r for r, t in self.turns.items() if formatted.startswith(t.before, at)), key=lambda r: len(self.turns[r].before), default=None)
            if role is None:
                at += len(self.other[0])
                role = until(self.other[1])
                yield role, until(self.other[2])
            else:
                at += len(self.turns[role].before)
                yield role, until(self.turns[role].after)


INSTRUCTIONS = Template(
    first=("system", "user"),
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>", False, ("user",)),
        "user": Turn("<s>[INST] ", " [/INST]", False, ("assistant",)),
        "assistant": Turn("<a>", "</s>", True, ("user",)),
    })

SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per turn: ``conv_id``, ``place`` from 0, ``segments`` (text and loss flag) and ``in_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``in_order`` is
    false where the template doesn't let the role speak; such a turn is still
    formatted. A null text is empty, a null role is the role without a name.
    Equal turn numbers are ordered by role and text; repeated rows are repeated
    turns. The rows of a conversation lie together and in order, however long it
    is: a task holds one batch of turns, never a conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches):
        current, place, state = object(), 0, START
        for batch in batches:
            places, segments, fits = [], [], []
            ids = batch.column(0).to_pylist()
            for conv, role, text in zip(ids, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if conv != current:
                    current, place, state = conv, 0, START
                places.append(place)
                segments.append([{"text": s, "loss": loss} for s, loss in template.segments(role, text)])
                fits.append(template.allowed(state, role))
                place, state = place + 1, role
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(segments, SEGMENTS), pa.array(fits, pa.bool_())],
                                             names=["conv_id", "place", "segments", "in_order"])

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, "
                                   "segments array<struct<text:string,loss:boolean>>, in_order boolean")


def summarize_conversations(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per conversation, what its formatted text holds when read back.

    ``formatted``: as returned by ``format_conversations``, in its order.
    ``turns_sha256`` covers role and text of each turn, a newline after both;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    schema = (f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint, n_out_of_order bigint")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        row, known = None, None
        for batch in batches:
            done = []
            for conv, place, segments, fits in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if row:
                        done.append(row)
                    row = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                text = "".join(s["text"] for s in segments)
                for role, body in template.parse(text):
                    row[1] += 1
                    row[2].update(f"{role}\n{body}\n".encode())
                learnt = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                row[3] += len(learnt)
                row[4].update(learnt.encode())
                row[5] += len(text)
                row[6] += not fits
            known = batch.schema.field(0).type
            yield as_batch(done, known)
        if row:
            yield as_batch([row], known)

    def as_batch(rows, id_type):
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in r] for r in rows]
        columns = list(zip(*rows)) or [()] * len(names)
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.select("conv_id", "place", "segments", "in_order").mapInArrow(run, schema)
