"""Conversations as training windows of a bounded number of tokens.

A window starts with the conversation's system turn, repeats a limited part
of what went before, and goes on with new turns as far as the budget allows.
Windows begin and end between turns.  Only new assistant texts count for the
loss; repeated ones are masked, so each is learned once.

A long conversation is cut by turn numbers into parts that are worked on
apart, each with the system turn and the last turns of the part before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tokenizers import encode, encoding

BUDGET = 1024
HISTORY = 256
#: Turn numbers per part of a long conversation.
PART = 1024
#: Tokens that any formatted turn has at least.
LEAST_TOKENS = 8
#: What a turn is to a part: its conversation's system turn, repeated from the part before, or its own.
SYSTEM, BEFORE, OWN = range(3)
START, END = "<|im_start|>", "<|im_end|>"
_turn = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Text in which no control string can stand: ``<|`` becomes ``<\\|``, and a backslash is doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> str:
    return f"{START}{escape(role).replace('\n', '\\\n')}\n{escape(text)}{END}\n"


def read_turns(window: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and where the escaped text starts and ends, of every turn of a window."""
    return [(unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _turn.finditer(window)]


@dataclass
class Windows:
    """Cuts a conversation, or a part of one, into windows, holding no more turns than one window has.

    A part after the first starts at a ``number`` above 0 and is told with
    ``recall`` what was said before.
    """

    count: Callable[[str], int]
    budget: int = BUDGET
    history: int = HISTORY
    system: tuple[str, int] | None = None
    repeated: list[tuple[str, str, int]] = field(default_factory=list)
    new: list[tuple[str, str, int]] = field(default_factory=list)
    number: int = 0

    def recall(self, role: str, text: str, place: int) -> None:
        """Take a turn that stood in an earlier part: its system turn or one that may be repeated."""
        formatted = format_turn(role, text)
        if place == BEFORE:
            self.repeated.append((role, formatted, self.count(formatted)))
        elif self.system is None:
            self.system = (formatted, self.count(formatted))

    def _repeat(self, turns: list[tuple[str, str, int]], size: int) -> None:
        """Repeat as many of the last ``turns`` as history and budget allow beside a new turn of ``size``."""
        fixed = self.system[1] if self.system else 0
        # The system turn is repeated by itself.
        turns = [t for t in turns if not self.system or t[:2] != ("system", self.system[0])]
        # Tokens from each turn to the end; the first that fits starts the repeated part.
        sums = np.cumsum([n for *_, n in turns][::-1])
        keep = int(np.searchsorted(sums, min(self.history, self.budget - fixed - size), side="right"))
        self.repeated = turns[len(turns) - keep:]

    def add(self, role: str, text: str) -> Iterator[dict]:
        """Take the next turn; yields the window that it no longer fits into."""
        formatted = format_turn(role, text)
        size = self.count(formatted)
        fixed = self.system[1] if self.system and self.number else 0
        if self.new and fixed + sum(n for *_, n in self.repeated + self.new) + size > self.budget:
            yield self.window()
            self._repeat(self.repeated + self.new, size)
            self.new = []
            self.number += 1
        elif not self.new:
            self._repeat(self.repeated, size)
        if role == "system" and self.system is None and not self.number and not self.new:
            self.system = (formatted, size)
        self.new.append((role, formatted, size))

    def window(self) -> dict:
        again = ([("system", *self.system)] if self.system and self.number else []) + self.repeated
        at, loss = 0, []
        for i, (role, formatted, _) in enumerate(again + self.new):
            if role == "assistant" and i >= len(again):
                begin = at + len(START) + len(escape(role)) + 1
                loss.append({"start": begin, "end": at + len(formatted) - len(END) - 1})
            at += len(formatted)
        return {"window": self.number, "text": "".join(formatted for _, formatted, _ in again + self.new),
                "repeated_turns": len(again), "new_turns": len(self.new),
                "tokens": sum(n for *_, n in again + self.new), "loss": loss}


FORMATTED = ("conv_id bigint, window bigint, text string, repeated_turns bigint, new_turns bigint, tokens bigint, "
             "loss array<struct<start: bigint, end: bigint>>")


def in_parts(turns: DataFrame, size: int, reach: int) -> DataFrame:
    """Every turn with its part and place, and again for each later part that has to know it.

    These are the conversation's system turn and the last ``reach`` turn
    numbers of the part before.  Turns without a number are in the first part.
    """
    number = F.col("turn")
    part = F.greatest(F.coalesce(F.floor(number / size), F.lit(0)), F.lit(0)).cast("bigint")
    own = F.struct(part.alias("part"), F.lit(OWN).alias("place"))
    later = F.struct((part + 1).alias("part"), F.lit(BEFORE).alias("place"))
    dealt = turns.select("conv_id", "turn", "role", "text", F.explode(
        F.when(number % size >= size - reach, F.array(own, later)).otherwise(F.array(own))).alias("_p"))
    parts = turns.select("conv_id", part.alias("part")).where("part > 0").distinct()
    # A system turn opens its conversation, so it has the lowest number, or none.
    first = turns.groupBy("conv_id").agg(F.when(F.count("*") == F.count("turn"), F.min("turn")).alias("first"),
                                         F.max(part).alias("last")).where("last > 0")
    system = (turns.where("role = 'system'").join(first.select(F.col("conv_id").alias("_id"), "first"),
                                                  F.col("conv_id").eqNullSafe(F.col("_id"))
                                                  & number.eqNullSafe(F.col("first"))).drop("_id", "first"))
    known = system.join(parts.select(F.col("conv_id").alias("_id"), "part"), F.col("conv_id").eqNullSafe(F.col("_id")))
    return dealt.select("conv_id", "turn", "role", "text", "_p.part", "_p.place").unionByName(
        known.select("conv_id", "turn", "role", "text", "part", F.lit(SYSTEM).alias("place")))


def format_conversations(turns: DataFrame, vocabulary: Broadcast, budget: int = BUDGET,
                         history: int = HISTORY, part_size: int = PART) -> DataFrame:
    """Windows of all conversations.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, window
    (ascending from 0, with a gap after every ``part_size`` turn numbers),
    text, repeated_turns and new_turns (the repeated ones come first),
    tokens, and loss: the spans of text, in characters, to be learned.  A turn longer than the budget has a window without history of
    its own and is not cut.  A null text or role counts as empty.  Turns
    without a number come first; repeated rows are turns of their own, those
    with the same number in the order of role and text.

    Turns are sorted within tasks and read as a stream, which needs the
    memory of one window.  A conversation of any length is spread over as
    many tasks as it has parts.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary.value)
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                            ("repeated_turns", pa.int64()), ("new_turns", pa.int64()), ("tokens", pa.int64()),
                            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        open_part, cut, out = None, None, []
        for batch in batches:
            for conv_id, part, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if cut is None or (conv_id, part) != open_part:
                    # A part can be told of turns before it and have none of its own.
                    if cut is not None and cut.new:
                        out.append({"conv_id": open_part[0], **cut.window()})
                    open_part = conv_id, part
                    cut = Windows(lambda s: len(encode(encoder, s)), budget, history, number=part << 32)
                if place == OWN:
                    out.extend({"conv_id": conv_id, **w} for w in cut.add(role or "", text or ""))
                else:
                    cut.recall(role or "", text or "", place)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if cut is not None and cut.new:
            yield pa.RecordBatch.from_pylist([{"conv_id": open_part[0], **cut.window()}], schema)

    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    ordered = (in_parts(rows, part_size, min(-(-history // LEAST_TOKENS), part_size)).repartition("conv_id", "part")
               .sortWithinPartitions("conv_id", "part", "place", "turn", "role", "text"))
    return ordered.select("conv_id", "part", "place", "role", "text").mapInArrow(formatted, FORMATTED)
