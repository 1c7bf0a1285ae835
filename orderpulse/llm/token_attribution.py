"""Token counts per section of a document.

A document is encoded once as a whole, since counts of separately encoded
parts don't add up to it.  The tokens' places in the text are then joined to
the sections' intervals, and a token that crosses a boundary is given to one
section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table
from orderpulse.llm.tokenizers import encode, encoding, vocabulary_file

#: A crossing token goes to the section of its first byte, or to the one that holds most of it (the earlier if equal).
RULES = ("first", "most")
#: Sections that a task holds before it passes them on; those of one text stay together.
HELD = 100_000


def attribute(token_ends: np.ndarray, section_starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section.

    Tokens and sections both cover the text without gaps: ``token_ends``
    ascends, ``section_starts`` begins with 0.  Both are byte offsets.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    starts = np.concatenate([[0], token_ends[:-1]])[:len(token_ends)]
    owner = np.searchsorted(section_starts, starts, side="right") - 1
    if rule == "most":
        last = np.searchsorted(section_starts, token_ends, side="left") - 1
        ends = np.append(section_starts[1:], token_ends[-1] if len(token_ends) else 0)
        for i in np.flatnonzero(last > owner):
            over = np.arange(owner[i], last[i] + 1)
            held = np.minimum(ends[over], token_ends[i]) - np.maximum(section_starts[over], starts[i])
            owner[i] = over[np.argmax(held)]
    return np.bincount(owner, minlength=len(section_starts))


def line_starts(text: bytes) -> np.ndarray:
    """Byte offsets of lines; a line holds its line end."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends[ends < len(text)]]).astype(np.int64)


def section_tokens(docs: DataFrame, vocabulary: Broadcast, rule: str = "first",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every line of every text.

    Returns doc_id, section (from 0), start and n_chars (in characters),
    tokens and doc_tokens.  A document's sections add up to its tokens.  An
    empty or null text has one section of 0 tokens.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary.value)
        lengths = np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.n_vocab)])

        def listed(batch: pa.RecordBatch, rows: list, parts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(*np.array(rows).T))),
                 *(pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts))],
                names=["doc_id", "section", "start", "n_chars", "tokens", "doc_tokens"])

        for batch in batches:
            rows, parts, held = [], [], 0
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                raw = text.encode()
                starts = line_starts(raw)
                ends = np.cumsum(lengths[encode(encoder, text)], dtype=np.int64)
                tokens = attribute(ends, starts, rule)
                # Bytes that begin a character, counted up to each section.
                begun = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])
                at = begun[np.append(starts, len(raw))]
                rows.append((i, len(starts)))
                parts.append((np.arange(len(starts)), at[:-1], np.diff(at), tokens, np.full(len(starts), len(ends))))
                held += len(starts)
                if held >= HELD:
                    yield listed(batch, rows, parts)
                    rows, parts, held = [], [], 0
            if rows:
                yield listed(batch, rows, parts)

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(
        counted, "doc_id bigint, section bigint, start bigint, n_chars bigint, tokens bigint, doc_tokens bigint")


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return section_tokens(corpus_table(spark, folder, "documents"), vocabulary_file(spark))
