"""Conversations as training windows under a token budget.

Running sums of the turns' tokens, marks included, decide where a window ends, always between turns. A window
starts with the conversation's system turn and a limited history of earlier turns, as long as
they fit beside the next turn; both are repeated text and carry no loss. Every assistant turn carries loss in exactly
one window. A turn that alone exceeds the budget gets a window of its own.

Turns are marked as ``### role: text</turn>``. Such marks inside roles and texts are escaped
with backslashes, so turns can be read back unchanged.

Rows are ordered by turn number, then role and text; repeated rows are turns of their own. Null
roles and texts are empty. Conversations are read as a stream of sorted rows: a task holds one
window at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .packing import encoder_of

WINDOW_TOKENS = 2048
HISTORY_TURNS = 2
_MARK = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str, role: bool = False) -> str:
    """``text`` without anything that could be taken for the marks of a turn."""
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>").replace("###", "\\###")
    return text.replace(":", "\\c") if role else text


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: ":" if m[1] == "c" else m[1], text)


def read_turns(window: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns = []
    for part in window.split("</turn>\n")[:-1]:
        role, _, text = part.removeprefix("### ").partition(": ")
        turns.append((unescape(role), unescape(text)))
    return turns


class Turn(NamedTuple):
    """A formatted turn: where its text stands between the marks, and its tokens with them."""
    role: str
    text: str
    start: int
    end: int
    tokens: int


def format_turn(role: str, text: str) -> Turn:
    """The turn as it stands in a window; its tokens are not counted yet."""
    start = f"### {escape(role, role=True)}: "
    said = start + escape(text)
    return Turn(role, f"{said}</turn>\n", len(start), len(said), 0)


class Windows:
    """Cuts one conversation into windows while its turns arrive."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: list[Turn] = []
        self.head: list[Turn] = []
        self.new: list[Turn] = []
        self.sum = self.number = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if self.new and self.sum + turn.tokens > self.budget:
            yield self.close()
            # The system turn and as much of the latest turns as leaves room for the next one.
            room = self.budget - turn.tokens
            self.head = [t for t in self.system if t.tokens <= room]
            room -= sum(t.tokens for t in self.head)
            recent: list[Turn] = []
            for old in reversed(self.last[-self.history:] if self.history else []):
                room -= old.tokens
                if room < 0 or any(old is t for t in self.system):
                    break
                recent.insert(0, old)
            self.head += recent
            self.sum = sum(t.tokens for t in self.head)
        if not self.number and not self.new and turn.role == "system":
            self.system = [turn]
        self.new.append(turn)
        self.sum += turn.tokens

    def close(self) -> tuple:
        """The window so far: number, text, spans, tokens, repeated and new turns."""
        turns, spans, at = self.head + self.new, [], 0
        for i, turn in enumerate(turns):
            if i >= len(self.head) and turn.role == "assistant":
                spans.append({"start": at + turn.start, "end": at + turn.end})
            at += len(turn.text)
        row = (self.number, "".join(t.text for t in turns), spans, self.sum, len(self.head),
               len(self.new))
        self.last, self.new, self.number = self.new, [], self.number + 1
        return row


_FIELDS = ("window int, text string, loss array<struct<start:int,end:int>>, tokens int, "
           "n_repeated int, n_new int")


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS,
                         history: int = HISTORY_TURNS) -> DataFrame:
    """One row per window of each conversation, in order within a partition.

    ``turns`` has conv_id, turn, role and text. ``loss`` holds the character spans to train on.
    """
    source = turns.sparkSession.sparkContext.broadcast(tokenizer)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {_FIELDS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, state = encoder_of(source.value), None, None
        for batch in batches:
            rows = []
            turns = [format_turn(role, text) for role, text in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            split = [t.text.encode("utf-8", "surrogatepass").split() for t in turns]
            encoder.learn(split)
            for conv, turn, words in zip(batch.column(0).to_pylist(), turns, split, strict=True):
                if state is None or conv != held:
                    if state is not None:
                        rows.append((held, *state.close()))
                    held, state = conv, Windows(budget, history)
                size = sum(len(encoder.words[w]) for w in words) // 4
                rows += [(conv, *w) for w in state.add(turn._replace(tokens=size))]
            yield _batch(rows)
        if state is not None:
            yield _batch([(held, *state.close())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(arrow.names, r, strict=True)) for r in rows], arrow)

    ordered = (turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns, loss text and size.

    ``windows`` must still have the order in which ``format_conversations`` returns them.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for w in batch.to_pylist():
                if w["window"] == 0:
                    if held:
                        rows.append(held)
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    held = [w["conv_id"], 0, turns, 0, loss, 0]
                for role, text in read_turns(w["text"])[w["n_repeated"]:]:
                    held[1] += 1
                    held[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in w["loss"]:
                    said = unescape(w["text"][span["start"]:span["end"]])
                    held[3] += len(said)
                    held[4].update(said.encode("utf-8", "surrogatepass"))
                held[5] += len(w["text"])
            yield _rows(rows)
        if held:
            yield _rows([held])

    def _rows(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(arrow.names, (r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]),
                      strict=True)) for r in rows], arrow)

    return windows.mapInArrow(run, schema)
