"""Merkle manifest of a table: a tree of digests for each group of rows, and one over their roots.

Whoever holds the root can test a single row with the digests beside its way
up.  A parent's children are spread into columns, one for each slot: all
columns joined give the parent's digest, and all but a child's own give the
siblings that its proof needs.  The trees grow level by level, so the number
of jobs follows the logarithm of the largest group.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxtrail.session import checkpoint_root

FANOUT = 16
STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, a dash for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def _placed(nodes: DataFrame) -> DataFrame:
    """Add each node's place in its tree (``tree``, by ``rank``), counted from 0, and the tree's size.

    Nodes are cut by range, so a tree that holds most rows is spread over
    many tasks; only the row counts of its ranges are added up in order.
    """
    checkpoint_root(nodes.sparkSession)
    # Equal rows differ in this number, so that they can be cut apart too.
    nodes = nodes.withColumn("copy", F.monotonically_increasing_id())
    cut = (
        nodes.repartitionByRange("tree", "rank", "copy").sortWithinPartitions("tree", "rank", "copy")
        .select("tree", "node", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    ).checkpoint()
    by_part = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part",
        (F.coalesce(F.sum("rows").over(by_part), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    return cut.join(ranges, ["tree", "part"]).select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "node")


def _joined(slots: Iterable[int]) -> str:
    """SQL for the digests in some of a run's columns, joined; empty columns add nothing."""
    return f"concat_ws({', '.join(['\'\'', *(f'slot{i}.digest' for i in slots)])})"


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The nodes of every level, from the leaves up, and the runs of children between two levels."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, runs = [nodes], []
    while largest > 1:
        slots = [F.expr(f"first(CASE WHEN place % {FANOUT} = {i} THEN node END, true) AS slot{i}") for i in range(FANOUT)]
        run = levels[-1].where("size > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
            F.expr(f"(max(size) + {FANOUT - 1}) div {FANOUT}").alias("size"), *slots
        ).checkpoint()
        runs.append(run)
        joined = F.expr(f"named_struct('digest', sha2({_joined(range(FANOUT))}, 256)) AS node")
        levels.append(run.select("tree", "place", "size", joined))
        largest = -(-largest // FANOUT)
    return levels, runs


def _ends(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree; a lone leaf is its tree's root."""
    roots = [nodes.where("size = 1").select("tree", "node.digest") for nodes in levels]
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return found.checkpoint()


def _paths(levels: list[DataFrame], runs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with the steps up to its tree's root, followed by the path that ``above`` gives the tree."""
    children = ", ".join(
        f"named_struct('place', place * {FANOUT} + {i}, 'node', slot{i}, 'step', "
        f"named_struct('before', {_joined(range(i))}, 'after', {_joined(range(i + 1, FANOUT))}))"
        for i in range(FANOUT)
    )
    rest = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for nodes, run in zip(reversed(levels), [None, *reversed(runs)], strict=True):
        here = nodes.where("size = 1").join(above, "tree").select("tree", "place", "node", "path", *rest)
        if run is not None:
            below = run.join(found.drop("node"), ["tree", "place"]).select("tree", F.expr(f"explode(array({children})) AS child"), "path", *rest)
            path = F.concat(F.array("child.step"), "path").alias("path")
            here = here.union(below.where("child.node is not null").select("tree", "child.place", "child.node", path, *rest))
        found = here
    return found


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, kept: Mapping[str, Column]) -> DataFrame:
    """Digests and proof of every row: the ``kept`` columns, leaf, subroot, root, path.

    Each value of ``group``, null included, has a tree of its own with its rows by
    ``order``; nulls come first, and rows of equal order follow their digests.
    The groups' roots, in byte order of the group, are the leaves of a last tree
    with the root of all.  ``path`` holds the digests before and after the
    row's own at each level.  Other columns of ``rows`` are not read, repeated rows
    are leaves of their own, and an empty table gives no rows.
    """
    names = {f"kept{i}": name for i, name in enumerate(kept)}
    inner = [kept[name].alias(own) for own, name in names.items()]
    # The sign keeps an empty name apart from null, which sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("by"), F.struct(leaf.alias("digest"), *inner).alias("node"))
    levels, runs = _grow(_placed(leaves.select("tree", F.struct("by", "node.digest").alias("rank"), "node")))
    roots = _ends(levels)
    top = roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.struct("digest", F.col("tree").alias("of")).alias("node"))
    top_levels, top_runs = _grow(_placed(top))
    root = _ends(top_levels).select("tree", F.col("digest").alias("root"), F.array().cast(STEP).alias("path"))
    above = _paths(top_levels, top_runs, root).select(F.col("node.of").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root")
    found = _paths(levels, runs, above)
    return found.select(*[F.col(f"node.{own}").alias(name) for own, name in names.items()], F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def verify_rows(rows: DataFrame, columns: Sequence[str], received: Mapping[str, str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Test received copies of rows against the manifest of the original ones.

    ``columns`` go into a row's digest, in this order; ``received`` names, for
    columns that came over again, the column that holds the copy.  Output:
    key, leaf, subroot, root, proof_sha256 (digest of all siblings), folded_root
    (from the received row and the original siblings) and verified.
    """
    original = row_digest([F.col(c) for c in columns])
    copy = row_digest([F.col(received.get(c, c)) for c in columns])
    found = manifest(rows, group, key, original, {key: F.col(key), "copy": copy})
    folded = found.withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return folded.select(
        key, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
