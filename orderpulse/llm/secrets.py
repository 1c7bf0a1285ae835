"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to telling names, access keys and long
hexadecimal strings.  Other long strings are put to a battery of tests under
the encoding they seem to have: are its symbols equally frequent
(chi-squared), do high and low symbols alternate as often as by chance
(runs), is a symbol independent of the one before (serial correlation)?
Ordinary strings fail at least one.

A key in a path or a longer name is joined to it by symbols that its encoding
may use as well.  So a run is read in several ways, and every way that is
long enough is tested.

The tests have more power the longer a string is, and a corpus holds many
strings.  So the strings are grouped by length, and within each group the
Benjamini-Hochberg procedure says which ones are not random with a bounded
share of false discoveries.  The others are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, stored

#: Name, pattern, group that is measured and its least length, in the order in which kinds are listed.
KINDS = [
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run of 32 or more is found at its start, as it would be without the lower bound.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
OTHER = "random"
RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
#: What may be one string within a run: base64, base64 for URLs, and letters and digits alone.
READINGS = [re.compile(symbols + "{24,}={0,2}") for symbols in ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]", "[A-Za-z0-9]")]
#: Letters from common to rare, so that words differ most from random letters.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Encodings by their symbols, in order; a string has the first one that holds all its symbols.
ENCODINGS = [LETTERS, LETTERS.upper(), LETTERS + LETTERS.upper(), "0123456789", "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"]
#: Share of random strings among those set aside as ordinary.
FALSE_DISCOVERIES = 0.05
#: Upper bounds of the length groups.
LENGTH_GROUPS = (32, 48, 64, 128)
LEVELS = 1000


def _chi_squared_tail(x: float, freedom: int) -> float:
    """Chance of a chi-squared value of at least x (Wilson-Hilferty)."""
    spread = 2 / (9 * freedom)
    return 0.5 * erfc(((x / freedom) ** (1 / 3) - 1 + spread) / sqrt(2 * spread))


def randomness(text: str) -> float:
    """The chance that a random string of the same encoding looks no more random than this one.

    The lowest of three p-values, corrected for taking the lowest.  0 for
    strings of no known encoding.
    """
    text = text.rstrip("=")
    symbols = next((e for e in ENCODINGS if set(text) <= set(e)), None)
    if symbols is None or not text:
        return 0.0
    place = {c: i for i, c in enumerate(symbols)}
    values = np.array([place[c] for c in text], float)
    n, size = len(values), len(symbols)
    bins = max(2, min(size, n // 5))
    edges = np.bincount(np.arange(size) * bins // size, minlength=bins) * (n / size)
    seen = np.bincount((values * bins // size).astype(int), minlength=bins)
    uniform = _chi_squared_tail(float(((seen - edges) ** 2 / edges).sum()), bins - 1)
    high = values >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    alternating = erfc(abs(runs - mean) / spread / sqrt(2))
    # By character code, so that an alphabet in its usual order is seen as one.
    codes = np.array([ord(c) for c in text], float)
    apart = codes - codes.mean()
    correlation = float(apart[1:] @ apart[:-1] / max(apart @ apart, 1e-9))
    independent = erfc(abs(correlation + 1 / n) * sqrt(n) / sqrt(2))
    return min(1.0, 3 * min(uniform, alternating, independent))


def length_group(length: int) -> int:
    return int(np.searchsorted(LENGTH_GROUPS, length))


def candidates(text: str) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Strings that may be secrets, in order: start, end and those that contain the string (at most two)."""
    out = []
    for run in RUN.finditer(text):
        spans = {m.span() for reading in READINGS for m in reading.finditer(text, *run.span())}
        around: list[tuple[int, int]] = []
        for start, end in sorted(spans, key=lambda x: (x[0], -x[1])):
            around = [x for x in around if x[1] > start]
            out.append((start, end, [x for x in around if x[1] >= end]))
            around.append((start, end))
    return out


def find(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, float, list[tuple[int, int, float]]]]]:
    """Known forms (kind, start, end) in order, and other candidates.

    These have start, end, randomness and the candidates that contain them,
    with the same three values.  None of them touches a known form.
    """
    known = [(start, k, end) for k, (_, pattern, group, least) in enumerate(KINDS)
             for start, end, size in ((*m.span(), m.end(group) - m.start(group)) for m in pattern.finditer(text))
             if size >= least]
    known.sort()
    # How far the known forms reach that start before each place; one touches a candidate if they reach into it.
    begins, reach = [start for start, *_ in known], [0, *accumulate((end for *_, end in known), max)]
    spans = candidates(text)
    chances = {(i, j): randomness(text[i:j]) for i, j, _ in spans if reach[bisect_left(begins, j)] <= i}
    others = [(i, j, chances[i, j], [(*x, chances[x]) for x in around if x in chances])
              for i, j, around in spans if (i, j) in chances]
    return [(KINDS[k][0], start, end) for start, k, end in known], others


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Known forms and candidates of every text: doc_id, known and others, both arrays of spans.

    Spans are in characters, the end exclusive.  A candidate's ``around``
    holds those that contain it.  A null text counts as empty.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    tested = [("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]
    candidate = pa.struct([*tested, ("around", pa.list_(pa.struct(tested)))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = [], []
            for value in batch.column(1):
                a, b = find(value.as_py() or "")
                known.append([{"kind": kind, "start": start, "end": end} for kind, start, end in a])
                others.append([{"start": start, "end": end, "chance": chance,
                                "around": [{"start": i, "end": j, "chance": c} for i, j, c in around]}
                               for start, end, chance, around in b])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(span)),
                                              pa.array(others, pa.list_(candidate))],
                                             names=["doc_id", "known", "others"])

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(
        scanned, "doc_id bigint, known array<struct<kind: string, start: bigint, end: bigint>>, "
                 "others array<struct<start: bigint, end: bigint, chance: double, "
                 "around: array<struct<start: bigint, end: bigint, chance: double>>>>")


def ordinary_below(found: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[float]:
    """Per length group the randomness up to which strings are set aside as ordinary.

    The Benjamini-Hochberg procedure over all candidates of the corpus,
    counted in ``LEVELS`` steps of the p-value.
    """
    sizes = F.col("x.end") - F.col("x.start")
    group = sum((sizes > bound).cast("int") for bound in LENGTH_GROUPS)
    counts = (found.select(F.explode("others").alias("x"))
              .groupBy(group.alias("group"), F.ceil(F.col("x.chance") * LEVELS).cast("int").alias("level"))
              .count().collect())  # at most (groups) * (LEVELS + 1) rows
    out = []
    for g in range(len(LENGTH_GROUPS) + 1):
        levels = np.zeros(LEVELS + 1)
        for row in counts:
            if row["group"] == g:
                levels[row["level"]] = row["count"]
        share = np.cumsum(levels) / max(levels.sum(), 1)
        passed = np.flatnonzero(np.arange(LEVELS + 1) / LEVELS <= rate * share)
        out.append(float(passed[-1] / LEVELS) if len(passed) else 0.0)
    return out


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every document: doc_id, known and random, arrays of (kind, start, end) in order of start.

    A random string within another one is not listed by itself.
    """
    found = stored(scan(docs, id_column, text_column), "secrets")
    bounds = F.array(*[F.lit(x) for x in ordinary_below(found)])

    def group(x):
        return sum(((x["end"] - x["start"]) > bound).cast("int") for bound in LENGTH_GROUPS)

    def passes(x):
        return x["chance"] > F.get(bounds, group(x))

    random = F.filter("others", lambda x: passes(x) & ~F.exists(x["around"], passes))
    return found.select("doc_id", "known", F.transform(random, lambda x: F.struct(
        F.lit(OTHER).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("random"))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents.

    Returns doc_id, the number of known forms by kind, the SHA-256 of the
    known forms' spans and all spans, written kind:start:end and separated
    by commas.
    """
    found = secrets(corpus_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    # By start, then in the order of kinds, which a stable sort of the two lists keeps.
    every = F.array_sort(F.concat("known", "random"), lambda a, b: (a["start"] - b["start"]).cast("int"))
    def number(kind):
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(kind) for kind, *_ in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))
