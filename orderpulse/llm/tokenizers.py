"""Byte-level BPE tokenizers on executors."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How text is split before merges, as the published vocabularies expect it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Characters of white space from which on a run is encoded in pieces of this length.
BLANKS = 1024
# White space as the split pattern sees it, up to the last character, which belongs to the word that follows.
_long_blanks = re.compile(r"[^\S\x1c-\x1f]{%d,}(?![\S\x1c-\x1f])" % BLANKS)


def vocabulary_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The bytes of a rank file (about a megabyte), so that executors need no copy of their own.

    ``path`` defaults to ``VOCABULARY`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a whole text.

    The split pattern goes back over white space and fails on runs of a
    million characters.  So a run of ``BLANKS`` or more is cut into pieces of
    that length, each encoded by itself; everything else is encoded as ever.
    """
    if len(text) < BLANKS:
        return encoder.encode_ordinary(text)
    out, done = [], 0
    for run in _long_blanks.finditer(text):
        out += encoder.encode_ordinary(text[done:run.start()])
        for at in range(*run.span(), BLANKS):
            out += encoder.encode_ordinary(text[at:min(at + BLANKS, run.end())])
        done = run.end()
    return out + encoder.encode_ordinary(text[done:])


def token_count(text: Column, vocabulary: Broadcast) -> Column:
    """Tokens of each text; 0 for null."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = encoding(vocabulary.value)
        return pa.array([len(encode(encoder, x.as_py() or "")) for x in texts], pa.int64())

    return count(text)
