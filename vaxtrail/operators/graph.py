"""Iterative graph operators written as joins and grouped minima.

Links are never expanded into all pairs of a group: a group (for example a
shift slot) is a node of its own that every member connects to, so the
work per round is linear in the memberships.  Every round checkpoints its
state to the shared checkpoint folder, which cuts the lineage and lets a
lost executor be recovered from the last round instead of from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxtrail.session import checkpoint_root

# Links that one task joins by itself, at most.
TASK_LINKS = 1_000_000


def ranked(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct ids in order, and every id's place among them."""
    known = ids.unique()
    known = known.take(pc.sort_indices(known))
    return known, pc.index_in(ids, known).to_numpy(zero_copy_only=False).astype(np.int64)


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label of each number's component once ``a`` and ``b`` are linked too."""
    while True:
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return labels
        a, b, low = a[apart], b[apart], np.minimum(one, other)[apart]
        labels = labels.copy()
        np.minimum.at(labels, one[apart], low)
        np.minimum.at(labels, other[apart], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _contracted(links: DataFrame, roots: bool = False) -> DataFrame:
    """Links ``a, b`` that join the same nodes as the given ones, at most one for each node of a task.

    Every node points at the smallest node that the task's links join it to;
    with ``roots``, that one points at itself.  A task holds about
    ``TASK_LINKS`` links at a time.
    """
    most = TASK_LINKS

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        known, place = ranked(pa.concat_arrays([c for name in ("a", "b") for c in table[name].chunks]))
        labels = joined_labels(np.arange(len(known)), place[: len(table)], place[len(table) :])
        nodes = np.arange(len(known)) if roots else np.flatnonzero(labels != np.arange(len(known)))
        return pa.RecordBatch.from_arrays([known.take(pa.array(nodes)), known.take(pa.array(labels[nodes]))], ["a", "b"])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows > most:
                found = stars(held)
                held, rows = [found], found.num_rows
                if 2 * rows > most:
                    yield found
                    held, rows = [], 0
        if rows:
            yield stars(held)

    return links.mapInArrow(contract, ", ".join(f"{c} {t}" for c, t in links.dtypes))


def edge_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges ``a, b``.

    Output: node, component (the smallest node of the component) for every
    node that has an edge to another.  Each task first joins the links that it
    has.  If the remaining ones are no more than a task can hold, they are
    joined at once, without a shuffle.  Otherwise each round points the neighbours of a
    node at the smallest node around it, first the larger ones, then the
    smaller ones, until every node points at its component's smallest node.
    Path lengths shrink by a factor each round, so long chains settle in
    about log n rounds.  Minima are combined before they are shuffled, and
    the joins can be split where one node has very many neighbours.
    """
    checkpoint_root(edges.sparkSession)
    links = _contracted(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")).checkpoint()
    if links.count() <= TASK_LINKS:
        return _contracted(links.coalesce(1), roots=True).toDF("node", "component").checkpoint()
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(low, "a")
        links = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``nodes`` has a ``node`` column (string, distinct); ``memberships`` has
    ``node`` and ``group`` columns: nodes sharing a group are linked.  Output:
    node, component (the smallest node id of its component, in code-point
    order).  Every member is linked to its group's smallest member only.
    """
    members = memberships.select("node", "group").distinct().join(nodes.select("node"), "node", "left_semi")
    first = members.groupBy("group").agg(F.min("node").alias("first"))
    found = edge_components(members.join(first, "group").select(F.col("node").alias("a"), F.col("first").alias("b")))
    return nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def reachable_levels(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Breadth-first levels from a start set.

    ``start`` holds the level-0 ids in column ``id``.  ``step(frontier)``
    returns the ids (column ``id``) reached in one step from the frontier.
    Level k+1 is every id reached from level k that has not appeared at a
    lower level and is not in ``exclude``.  Stops when a level is empty.
    Output: id, level (the smallest level, from 1).
    """
    spark = start.sparkSession
    checkpoint_root(spark)
    seen = start.select("id").distinct()
    if exclude is not None:
        seen = seen.unionByName(exclude.select("id")).distinct()
    seen = seen.checkpoint(eager=True)
    frontier = start.select("id").distinct()
    levels: list[DataFrame] = []
    for level in count(1):
        reached = step(frontier).select("id").distinct().join(seen, "id", "left_anti").checkpoint(eager=True)
        if reached.isEmpty():
            break
        # Each level is checkpointed on its own; their union has a short lineage.
        levels.append(reached.withColumn("level", F.lit(level)))
        seen = seen.unionByName(reached).checkpoint(eager=True)
        frontier = reached
    if not levels:
        return start.select("id", F.lit(1).cast("int").alias("level")).limit(0)
    found = levels[0]
    for part in levels[1:]:
        found = found.unionByName(part)
    return found.select("id", F.col("level").cast("int"))
