"""The manifest against plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderpulse.llm.merkle import build, fold, path_digest, proofs, row_digest

SCHEMA = "doc_id bigint, lang string, text string, tree string, place int"


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's siblings end to end."""
    paths, own = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            first = at // 8 * 8
            paths[i] += "".join(nodes[first:at] + nodes[at + 1:first + 8])
            own[i] = at // 8
        nodes = [_sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _rows(sizes: dict) -> list[tuple]:
    return [(i if i % 50 else None, lang, None if i % 7 == 0 else f"text {i % 90} é", "x", 1)
            for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 1300, "": 9, None: 513, "é": 64, "zh": 65}])
def test_manifest_equals_plain_python(spark, sizes):
    rows = _rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build(docs.withColumn("wrong", F.lit("0")), row_digest(F.col("doc_id"), F.col("text")), keep=("wrong", "place"))
    found = proofs(manifest).select("id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof"),
                                    fold(F.col("leaf"), F.col("path")).alias("folded"),
                                    fold(F.col("kept.wrong"), F.col("path")).alias("tampered"), "kept.place").collect()
    assert len(found) == len(rows) and all(r["place"] == 1 for r in found)
    assert all(r["folded"] == r["root"] != r["tampered"] for r in found)

    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, text)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: _tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    wanted = sorted((leaf, trees[name][0], root, _sha(path + rest)) for name, rest in zip(names, above)
                    for (*_, leaf), path in zip(sorted(groups[name]), trees[name][1]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == wanted
    assert [r["root"] for r in manifest.root().collect()] == [root]


def test_empty_table(spark):
    manifest = build(spark.createDataFrame([], SCHEMA), row_digest(F.col("text")))
    assert proofs(manifest).count() == 0 and manifest.root().count() == 0


def test_values_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("-", "-"), (None, None)], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b")).alias("d")).distinct().count() == 6
