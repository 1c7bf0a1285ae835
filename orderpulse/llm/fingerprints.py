"""Document fingerprints: threshold-scaled sketches of five-word shingles.

A fingerprint keeps every shingle hash below a fixed share of the hash range.
Which hashes are kept depends on nothing else in the text, so fingerprints
of unequal documents can be compared, and two fingerprints can be merged into
the one of both texts together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from orderpulse.llm.word_hashes import in_slices, shingles_of

#: Share of all shingle hashes that is kept.
KEPT = 0.25
#: Hexadecimal digits per kept hash.
DIGITS = 8


def sketches(texts: pa.Array) -> list[str]:
    """The kept hashes of each text, ascending, as one string of hexadecimal digits.

    A text whose hashes all lie above the threshold keeps its lowest one.
    Texts without words have an empty fingerprint.
    """
    shingles, at = shingles_of(texts)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = []
    for i, j in zip(at[:-1], at[1:]):
        own = np.unique(high[i:j])
        below = own[:max(1, int(np.searchsorted(own, int(KEPT * 2**32))))]
        out.append(below.astype(">u4").tobytes().hex())
    return out


def merged(a: str, b: str) -> str:
    """The fingerprint of all shingles of two texts, made from their fingerprints alone."""
    both = np.unique(np.frombuffer(bytes.fromhex(a + b), ">u4"))
    # A hash above the threshold only stands for a text that has none below it.
    return both[:max(1, int(np.searchsorted(both, int(KEPT * 2**32))))].tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated containment: the share of the smaller fingerprint that the other one has.

    Two empty fingerprints are alike (1), an empty one is unlike any other (0).
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    left, right = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
    return len(np.intersect1d(left, right, assume_unique=True)) / min(len(left), len(right))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text."""
    return pa.array([sketch for part in in_slices(texts) for sketch in sketches(part)], pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: ``likeness`` of two fingerprints; a null one counts as empty."""
    return pa.array([likeness(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
