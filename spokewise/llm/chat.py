"""Chat formatting: conversations to training text with a loss mask.

A declarative template names, for each role, the control strings around its text,
which roles may follow, and whether the text counts for the loss. A finite-state
machine over the roles walks each conversation in turn order, emits the text
segments and marks turns that the template does not allow at that point. Control
strings inside texts are escaped, so formatted text can be read back exactly.

Rows stream through sorted partitions with only the current state held, so a
conversation of any length needs constant memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"
START = "start"


@dataclass(frozen=True)
class Turn:
    """How one role is written: the control strings around its text, and the roles that may come before it."""

    before: str
    after: str
    follows: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template: a turn for each role, and the control strings for roles it does not list.

    Control strings start with ``<`` or ``[`` and end with ``>`` or ``]``, so none
    can begin inside another.
    """

    turns: dict[str, Turn]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    controls: re.Pattern = field(init=False, compare=False)

    def __post_init__(self):
        strings = {s for t in self.turns.values() for s in (t.before, t.after)} | set(self.other)
        if any(not re.fullmatch(r"[<\[][^\\]+[>\]]", s) for s in strings):
            raise ValueError("control strings must be enclosed in <> or [] and hold no backslash")
        if len({t.before for t in self.turns.values()} | {self.other[0]}) <= len(self.turns):
            raise ValueError("every role needs its own opening control string")
        tails = "|".join(f"(?<={re.escape(s[0])}){re.escape(s[1:])}" for s in sorted(strings, key=len, reverse=True))
        object.__setattr__(self, "controls", re.compile(f"(?={tails})"))

    def escape(self, text: str) -> str:
        """Doubles backslashes and puts one after the first character of each control string."""
        return self.controls.sub(lambda _: _ESCAPE, text.replace(_ESCAPE, _ESCAPE * 2))

    @staticmethod
    def unescape(text: str) -> str:
        """The text that ``escape`` was given."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (text, counts for the loss) pieces."""
        if role in self.turns:
            turn = self.turns[role]
            return [(turn.before, False), (self.escape(text), turn.loss), (turn.after, False)]
        return [(self.other[0] + self.escape(role) + self.other[1], False), (self.escape(text), False), (self.other[2], False)]

    def allows(self, state: str, role: str) -> bool:
        """Whether ``role`` may speak after ``state``."""
        return role in self.turns and state in self.turns[role].follows

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        openings = {t.before: (role, t.after) for role, t in self.turns.items()}
        at = 0
        while at < len(formatted):
            before = next((b for b in sorted(openings, key=len, reverse=True) if formatted.startswith(b, at)), None)
            if before:
                role, after = openings[before]
                at += len(before)
            else:
                if not formatted.startswith(self.other[0], at):
                    raise ValueError("no turn begins here")
                end = formatted.index(self.other[1], at)
                role, after = self.unescape(formatted[at + len(self.other[0]) : end]), self.other[2]
                at = end + len(self.other[1])
            end = formatted.index(after, at)
            yield role, self.unescape(formatted[at:end])
            at = end + len(after)


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": Turn("<<SYS>>", "<</SYS>>", (START,)),
        "user": Turn("[INST]", "[/INST]", (START, "system", "assistant")),
        "assistant": Turn("<s>", "</s>", ("user",), loss=True),
    }
)


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), in order within each partition.

    Returns ``(conv_id, position, valid, segments)``: the turn's place from 0,
    whether the template allows its role there, and its segments as
    ``array<struct<text, loss>>``. Joined in order, a conversation's segments are
    its training text.

    Null text and null role count as empty; a role that the template does not
    know is kept between the template's general control strings, as not valid.
    Turns with equal numbers are ordered by role, then text; repeated rows are
    kept; null turn numbers come first; a null conv_id is a conversation of its
    own. No rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            ids, places, valid, segments = batch.column(0).to_pylist(), [], [], []
            for conv, role, text in zip(ids, batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if conv != current:
                    current, state, position = conv, START, 0
                places.append(position)
                valid.append(template.allows(state, role))
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                state, position = role, position + 1
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int64()), pa.array(valid, pa.bool_()), pa.array(segments, kind)],
                ["conv_id", "position", "valid", "segments"],
            )

    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, position bigint, valid boolean, segments array<struct<text: string, loss: boolean>>")


def read_back(formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """What a trainer would see of each conversation, read from the formatted text alone.

    Takes the rows of ``format_conversations`` as they come, parses the text,
    undoes the escapes and returns one row per conversation: ``(conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars, valid)``. The digests
    are of ``role, newline, text, newline`` of every turn, and of all text under
    the loss mask. No rows give no rows.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[list] = []
        conv = None

        def flush() -> pa.RecordBatch:
            kinds = [id_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            columns = zip(*done, strict=True) if done else [[]] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)
            done.clear()
            return batch

        def close() -> None:
            if conv is not None:
                done.append([*conv[:2], conv[2].hexdigest(), conv[3], conv[4].hexdigest(), *conv[5:]])

        id_kind = None
        for batch in batches:
            id_kind = batch.column(0).type
            for key, position, valid, segments in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if position == 0:
                    close()
                    conv = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                for role, text in template.read(written):
                    conv[1] += 1
                    conv[2].update(f"{role}\n{text}\n".encode())
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                conv[3] += len(learned)
                conv[4].update(learned.encode())
                conv[5] += len(written)
                conv[6] &= valid
            yield flush()
        close()
        if done:
            yield flush()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean")
