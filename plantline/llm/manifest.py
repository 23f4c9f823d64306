"""A Merkle manifest of a table: one hash that stands for every row, with proofs.

Each row is hashed to a leaf. The leaves of one part of the table (for example a
language) stand in order of their id; every eight neighbours are hashed to a node
until one is left. The parts' nodes are hashed the same way to the root.

Only every third level is stored, one row for each 512 of the level below. To prove
rows, the levels between are computed again from the stored nodes below them, one
aligned subtree of at most 512 nodes at a time, and not kept. A proof lists, level by
level, the other nodes that are hashed together with the row's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.staging import stored
from plantline.operators.positions import dense_row_ids

#: Nodes hashed together, and levels from one stored level to the next.
RUN, LEVELS = 8, 3
TREE = RUN**LEVELS


def leaf_hash(*columns: Column | str) -> Column:
    """SHA-256 of values as text: '-' for null, else the number of UTF-8 bytes, ':' and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof; another leaf gives another root."""

    def up(node: Column, step: Column) -> Column:
        join = lambda start, n: F.array_join(F.slice(step["others"], start, n), "")
        return F.sha2(F.concat(join(F.lit(1), step["place"]), node, join(step["place"] + 1, F.lit(RUN))), 256)

    return F.aggregate(proof, leaf, up)


@dataclass(frozen=True)
class Manifest:
    """Stored levels of nodes, leaves first: of all parts, and of the tree over the parts.

    A node is ``part``, ``place`` in its level, ``hash`` and ``n``, the nodes in that level
    of its part; leaves carry further columns as ``row``.
    """

    parts: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> DataFrame:
        """One row with the ``root``; none for an empty table."""
        return self.top[-1].select(F.col("hash").alias("root"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees: ``part``, ``tree`` (place of its top), ``n``, ``nodes`` and their hashes in ``level_0`` to ``level_3``."""
    trees = nodes.groupBy("part", F.floor(F.col("place") / TREE).alias("tree")).agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct(*(c for c in nodes.columns if c not in ("part", "n"))))).alias("nodes")
    )
    trees = trees.withColumn("level_0", F.col("nodes.hash"))
    for k in range(LEVELS):
        below = F.col(f"level_{k}")
        run = lambda i: F.sha2(F.array_join(F.slice(below, i + 1, RUN), ""), 256)
        hashed = F.transform(F.sequence(F.lit(0), F.size(below) - 1, F.lit(RUN)), run)
        trees = trees.withColumn(f"level_{k + 1}", F.when(F.col("n") > RUN**k, hashed).otherwise(below))
    return trees


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and every stored level above them, up to one node a part."""
    levels = [leaves]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        above = _subtrees(levels[-1].drop("row")).select(
            "part",
            F.col("tree").alias("place"),
            F.col(f"level_{LEVELS}")[0].alias("hash"),
            F.ceil(F.col("n") / TREE).cast("bigint").alias("n"),
        )
        levels.append(stored(above, "manifest-level"))
    return levels


def build_manifest(
    docs: DataFrame, columns: Sequence[str], part_col: str, id_col: str = "doc_id", carry: Sequence[str] = ()
) -> Manifest:
    """Hash every row's ``columns`` to the root, part by part.

    Leaves of a part ascend by id (null first), equal ids by leaf; parts ascend by their
    UTF-8 bytes, null first. Repeated rows are leaves of their own. The id and the
    columns of ``carry`` go along with the leaves to the proofs.
    """
    rows = docs.select(
        F.col(part_col).alias("of"),
        F.col(id_col).alias("id"),
        leaf_hash(*columns).alias("hash"),
        F.struct(F.col(id_col), *carry).alias("row"),
    )
    rows = stored(rows, "leaves")
    order = [F.col("of").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("hash").asc()]
    leaves = stored(dense_row_ids(rows, order, id_col="at", start=0), "ordered-leaves")
    parts = leaves.groupBy("of").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).withColumnRenamed("of", "name")
    parts = stored(dense_row_ids(parts, [F.col("first")], id_col="part", start=0), "manifest-parts")
    placed = leaves.join(parts, F.col("of").eqNullSafe(F.col("name"))).select(
        "part", (F.col("at") - F.col("first")).alias("place"), "hash", "n", "row"
    )
    in_parts = _levels(placed)
    tops = in_parts[-1].select(F.lit(0).cast("bigint").alias("part"), F.col("part").alias("place"), "hash")
    return Manifest(in_parts, _levels(tops.withColumn("n", F.lit(parts.count()))))


def _prove(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of all ``nodes``, from those of the stored level ``above``."""
    trees = _subtrees(nodes).join(above.select("part", F.col("place").alias("tree"), "subroot", "proof"), ["part", "tree"])

    def steps(i: Column) -> Column:
        out = []
        for k in range(LEVELS):
            level, at = F.col(f"level_{k}"), F.floor(i / RUN**k).cast("int")
            place = at % RUN
            others = F.concat(F.slice(level, at - place + 1, place), F.slice(level, at + 2, RUN - 1 - place))
            out.append(F.when(F.col("n") > RUN**k, F.struct(place.alias("place"), others.alias("others"))))
        return F.concat(F.array_compact(F.array(*out)), F.col("proof"))

    proven = F.transform("nodes", lambda x, i: F.struct(x.alias("node"), steps(i).alias("steps")))
    return trees.select("part", "subroot", F.inline(proven)).select("part", "node.*", "subroot", F.col("steps").alias("proof"))


def prove_rows(manifest: Manifest) -> DataFrame:
    """A proof for every row of the table.

    The id and the carried columns, ``leaf``, ``subroot`` (of its part), ``root`` and
    ``proof``: for each level from the leaf to the root, the ``place`` of the row's node
    among at most eight, and the ``others`` from left to right.
    """
    none = F.array().cast("array<struct<place:int,others:array<string>>>")
    top = manifest.top[-1].withColumns({"subroot": F.col("hash"), "proof": none})
    for nodes in reversed(manifest.top[:-1]):
        top = _prove(nodes, top)
    found = top.select(F.col("place").alias("part"), F.lit(0).cast("bigint").alias("place"), F.col("hash").alias("subroot"), "proof")
    for nodes in reversed(manifest.parts[1:-1]):
        found = _prove(nodes, found)
    if len(manifest.parts) > 1:
        found = _prove(manifest.parts[0], found)
    else:  # no part has more than one row
        found = manifest.parts[0].join(found.drop("place"), "part")
    root = manifest.root.scalar()
    return found.select("row.*", F.col("hash").alias("leaf"), "subroot", root.alias("root"), "proof")
