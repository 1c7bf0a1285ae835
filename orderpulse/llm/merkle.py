"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Every row is a leaf.  The leaves of a group (say, a language) form a tree in
the order of their ids, in which each node is the digest of up to eight nodes
below it.  The roots of all groups form one more tree, whose root stands for
the whole dataset.

Of each tree only every third level is written.  A written node and the 512
below it on the next written level are an aligned subtree; whoever needs the
levels between, to go on upwards or to take the siblings of a proof, works
them out again from that subtree and drops them.  So no task ever holds more
than 512 nodes, however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import stored
from orderpulse.operators.ranking import global_position

FAN_OUT = 8
#: Levels from one written level to the next.
LEVELS = 3
SUBTREE = FAN_OUT**LEVELS
#: Rows that one task puts in order.
ORDERED = 1_000_000


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes so that no two rows read the same; null is ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """The written levels, lowest first, of the groups' trees and of the tree over their roots.

    Rows are nodes: tree, place on the level (from 0), size (nodes of the
    tree on that level), digest and row, which holds what belongs to a leaf.
    The last level has the root of each tree.
    """

    groups: list[DataFrame]
    whole: list[DataFrame]

    def root(self) -> DataFrame:
        """One row with the digest of the whole dataset; none if it is empty."""
        return self.whole[-1].select(F.col("digest").alias("root"))


def _joined(nodes: Column) -> Column:
    """The digests of every ``FAN_OUT`` neighbours; the last ones may be fewer."""
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT)),
                       lambda first: F.sha2(F.array_join(F.slice(nodes, first, F.lit(FAN_OUT)), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """Aligned subtrees over a written level: their leaves in order, and the digests of each level up to their top."""
    out = (level.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block"))
           .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"),
                F.first("size").alias("size"))
           .withColumn("level_0", F.col("nodes.digest")))
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        # A tree ends at the level where it has one node.
        out = out.withColumn(f"level_{i + 1}", F.when(F.col("size") > FAN_OUT**i, _joined(below)).otherwise(below))
    return out


def _grow(leaves: DataFrame) -> list[DataFrame]:
    levels = [leaves]
    while True:
        tops = stored(_subtrees(levels[-1]).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / SUBTREE).alias("size"),
            F.col(f"level_{LEVELS}")[0].alias("digest"), F.lit(None).cast("string").alias("row")), "manifest")
        levels.append(tops)
        if tops.where("size > 1").isEmpty():
            return levels


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Leaves (tree, digest, row and the columns of ``order``) with their place in their tree and its size."""
    rows = stored(rows, "leaves")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ORDERED)
    ranked = stored(global_position(rows, [F.col(c) for c in ("tree", *order, "digest")], "at", tasks), "leaves")
    trees = stored(ranked.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("size")), "trees")
    return ranked.join(trees, "tree").select("tree", (F.col("at") - F.col("first")).alias("place"), "size", "digest", "row")


def build(rows: DataFrame, digest: Column, group_column: str = "lang", id_column: str = "doc_id",
          keep: tuple[str, ...] = ()) -> Manifest:
    """The manifest of ``rows``, with ``digest`` (see ``row_digest``) as each row's leaf.

    Groups are ordered by name, null first, and the leaves of a group by id,
    null first, then by digest, so rows that repeat an id have a defined
    place.  The columns in ``keep`` are carried along to ``proofs``.
    """
    # A mark before each name keeps null apart from the empty name and in front of it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    own = F.struct(F.col(id_column).alias("id"), F.struct(F.lit(None).cast("string").alias("-"), *keep).alias("kept"))
    leaves = rows.select(tree.alias("tree"), F.col(id_column).alias("id"), digest.alias("digest"), own.alias("row"))
    groups = _grow(_placed(leaves, ["id"]))
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("tree").alias("row"))
    return Manifest(groups, _grow(_placed(roots, ["name"])))


def _steps(at: Column, size: Column) -> Column:
    """The siblings, to the left and to the right, of a subtree's leaf number ``at`` and of all nodes above it."""
    steps = []
    for i in range(LEVELS):
        own = F.floor(at / FAN_OUT**i).cast("int")
        place = own % FAN_OUT
        run = F.slice(F.col(f"level_{i}"), own - place + 1, F.lit(FAN_OUT))
        steps.append(F.when(size > FAN_OUT**i, F.struct(
            F.array_join(F.slice(run, F.lit(1), place), "").alias("left"),
            F.array_join(F.slice(run, place + 2, F.lit(FAN_OUT)), "").alias("right"))))
    return F.array_compact(F.array(*steps))


def _paths(levels: list[DataFrame]) -> DataFrame:
    """Every leaf's row, digest, root of its tree, and siblings from itself up to that root."""
    above = levels[-1].select("tree", "place", F.col("digest").alias("root"),
                              F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    for level in reversed(levels[:-1]):
        found = _subtrees(level).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        leaves = F.transform("nodes", lambda node, i: F.struct(
            node["place"].alias("place"), node["digest"].alias("digest"), node["row"].alias("row"),
            F.concat(_steps(i, F.col("size")), F.col("path")).alias("path")))
        above = found.select("tree", "root", F.inline(leaves))
    return above.select("tree", "row", "digest", "root", "path")


def proofs(manifest: Manifest) -> DataFrame:
    """What proves that a row belongs to the dataset, for every row.

    Returns the id, kept (a struct of the columns to keep), leaf, subroot
    (the root of the row's group), root, and path: from the leaf to the root,
    the digests to the left and to the right of each node, end to end.
    """
    groups = _paths(manifest.whole).select(F.col("row").alias("tree"), F.col("root").alias("top"),
                                           F.col("path").alias("rest"))
    return (_paths(manifest.groups).join(stored(groups, "groups"), "tree")
            .select("row.id", "row.kept", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("top").alias("root"), F.concat("path", "rest").alias("path")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; the row is unchanged if that is the manifest's root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, end to end."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
