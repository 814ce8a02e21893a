"""Chat formatting: conversations of typed content parts as training text.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Texts may hold such
control strings themselves, so a backslash goes after the ``<`` of every ``<|``
(and one more where some are there already); nothing else in a formatted turn
can then be mistaken for markup, and the original text can be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
PLAIN, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<position:int,type:string,uri:string,tokens:int>"


def escape(text: str) -> str:
    return PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


class Costs(NamedTuple):
    """Tokens that an attachment expands to in the model's input."""

    image_patch: int = 28  # side of the square of pixels that makes one token
    audio_per_second: float = 25.0
    document_page: int = 1024


class Flattener:
    """Visits the parts of one turn in order and writes their text.

    Text is escaped; an image, a sound or a document becomes a numbered
    placeholder, and its reference and token count are recorded. A part of
    another type is kept as an attachment without tokens.
    """

    def __init__(self, costs: Costs) -> None:
        self.costs = costs
        self.attachments: list[dict[str, Any]] = []

    def flatten(self, parts: list[dict[str, Any] | None]) -> str:
        """All parts of a turn. Texts next to each other are escaped as one, since a
        control string can begin in one and end in the next."""
        written = []
        for texts, run in groupby(parts, lambda part: (part or {}).get("type") == "text"):
            own = [{"type": "text", "text": "".join(p.get("text") or "" for p in run)}] if texts else run
            written.extend(map(self.visit, own))
        return "".join(written)

    def visit(self, part: dict[str, Any] | None) -> str:
        part = part or {}
        return getattr(self, f"visit_{part.get('type')}", self.visit_other)(part)

    def visit_text(self, part: dict[str, Any]) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict[str, Any]) -> str:
        side = self.costs.image_patch
        return self.attach(part, -(-(part.get("width") or 0) // side) * -(-(part.get("height") or 0) // side))

    def visit_audio(self, part: dict[str, Any]) -> str:
        return self.attach(part, math.ceil((part.get("seconds") or 0) * self.costs.audio_per_second))

    def visit_document(self, part: dict[str, Any]) -> str:
        return self.attach(part, (part.get("pages") or 0) * self.costs.document_page)

    def visit_other(self, part: dict[str, Any]) -> str:
        return self.attach(part, 0)

    def attach(self, part: dict[str, Any], tokens: int) -> str:
        position = len(self.attachments) + 1
        kind = part.get("type") or "part"
        self.attachments.append({"position": position, "type": kind, "uri": part.get("uri"), "tokens": tokens})
        return f"<|{re.sub('[^a-z]', '', kind) or 'part'}_{position}|>"


def text_part(text: Column) -> Column:
    """The content of a turn that only has a text."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), empty.alias("uri"), empty.alias("width"),
                            empty.alias("height"), empty.alias("seconds"), empty.alias("pages")).cast(PART))


def format_turns(turns: DataFrame, costs: Costs | None = None, learned_role: str = "assistant") -> DataFrame:
    """Each turn as training text.

    ``turns`` has conv_id, turn, role and parts (an array of ``PART``). Returns
    conv_id, turn, formatted, loss_start and loss_length (the range of characters
    that the model learns: the content of the learned role's turns), attachments and
    extra_tokens (their tokens in sum). A null role, text or part list counts as empty.
    """
    costs = costs or Costs()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("position", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())])
        for batch in batches:
            texts, starts, lengths, attached, extra = [], [], [], [], []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                flattener = Flattener(costs)
                head = START + escape(role or "").replace("\n", LINE) + "\n"
                body = flattener.flatten(parts or [])
                texts.append(head + body + END + "\n")
                starts.append(len(head))
                lengths.append(len(body) if role == learned_role else 0)
                attached.append(flattener.attachments)
                extra.append(sum(a["tokens"] for a in flattener.attachments))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(attached, pa.list_(kinds)), pa.array(extra, pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_length", "attachments", "extra_tokens"])

    kind = {f.name: f.dataType.simpleString() for f in turns.schema}
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(
        write, f"conv_id {kind['conv_id']}, turn {kind['turn']}, formatted string, loss_start long, loss_length long, "
               f"attachments array<{ATTACHMENT}>, extra_tokens long")


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn; placeholders stay in the text."""
    role, _, body = formatted[len(START):-len(END) - 1].partition("\n")
    return unescape(role.replace(LINE, "\n")), unescape(body)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted turns in order.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (the learned texts), formatted_chars. Turns of equal
    number follow the order of their formatted text. A digest needs its
    conversation's turns one after another, so they pass through one task, which holds
    one batch of them at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current: Any = None
        count = learned = chars = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def row() -> tuple[Any, ...]:
            return current, count, turns.hexdigest(), learned, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for conv_id, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if count and conv_id != current:
                    rows.append(row())
                    count = learned = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, body = read_turn(text)
                own = unescape(text[start:start + length])
                turns.update(f"{role}\n{body}\n".encode())
                loss.update(own.encode())
                current, count, learned, chars = conv_id, count + 1, learned + len(own), chars + len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
        if count:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row(), strict=True))], schema)

    kind = formatted.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", {"int": pa.int32(), "string": pa.string()}.get(kind.simpleString(), pa.int64())),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_length")
            .mapInArrow(digest, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
