"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is rotated and kept as one bit a component, with its length and
its share along that code.  Counting common bits estimates a score; what lies
off the code is bounded by the Cauchy-Schwarz inequality, so a row is left out
only when its score cannot matter.  The others are scored exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxtrail.session import scratch_path

# Rows, and anchors, that one task holds.
BLOCK = 65_536
# Bits that a component of an anchor is rounded to.
PLANES = 6
# Best estimates that are scored first, to know what a row has to reach.
FIRST = 64


def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a size."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), size), np.int64)
    found[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode_vectors(rows: DataFrame, anchors: Column, size: int, key: str, label: str, vector: str) -> DataFrame:
    """Rows with whole-number vectors, their codes, their share along the code and their length.

    Each component becomes floor(256 * x).  Rows with a null key, label or
    vector, or with a null or non-finite component, are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            whole = _matrix(batch.column(2), size)
            turned = whole @ turn
            codes = _pack(turned > 0)
            along, length = np.abs(turned).sum(axis=1) / np.sqrt(size), np.linalg.norm(turned, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(along), pa.array(length)],
                ["id", "label", "whole", "asks", "code", "along", "length"],
            )

    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    kept = kept.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("whole"), anchors.alias("asks"))
    return kept.mapInArrow(encode, "id long, label long, whole array<long>, asks boolean, code binary, along double, length double")


class Block:
    """Rows of one task, ready to be asked for an anchor's best."""

    def __init__(self, table: pa.Table, size: int) -> None:
        # A key that repeats counts once.
        self.ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        self.labels, self.whole = table["label"].to_numpy(), _matrix(table["whole"], size)
        self.codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.along, self.length = table["along"].to_numpy(), table["length"].to_numpy()
        self.off = np.sqrt(np.maximum(self.length**2 - self.along**2, 0))
        self.size = size
        # Below 2**53 every sum of products is exact in this type, above it whole numbers are used.
        self.exact = self.whole.astype(np.float64) if self.length.max(initial=0) < 2**26 else self.whole

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Estimates of all rows' scores with a rotated anchor, and what they lie between for certain."""
        low = turned.min()
        step = (turned.max() - low) / (2**PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        common = np.zeros(len(self.ids), np.int64)
        for plane in range(PLANES):
            common += np.bitwise_count(self.codes & _pack((levels >> plane & 1)[None] > 0)).sum(axis=1, dtype=np.int64) << plane
        root = np.sqrt(self.size)
        # The anchor's share along each row's code, and how far rounding may have moved it.
        share = (low * (2 * self.ones - self.size) + step * (2 * common - levels.sum())) / root
        error = np.abs(turned - low - step * levels).sum() / root
        length = np.linalg.norm(turned)
        off = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(share) - error, 0) ** 2, 0))
        estimate = self.along * share
        reach = self.along * error + self.off * off + 1e-9 * length * self.length + 1e-6
        return estimate, estimate - reach, estimate + reach

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        wide = self.exact.dtype == np.int64 or np.abs(anchor).max(initial=0) * np.sqrt(self.size) >= 2**26
        return self.whole[rows] @ anchor if wide else (self.exact[rows] @ anchor.astype(np.float64)).astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray]:
        """The first rows by score, ties by smaller id."""
        if len(rows) > take:
            some = scores >= np.partition(scores, -take)[-take]
            rows, scores = rows[some], scores[some]
        order = np.lexsort((self.ids[rows], -scores))[:take]
        return rows[order], scores[order]

    def positives(self, anchor: np.ndarray, turned: np.ndarray, name: int, label: int, take: int) -> tuple[np.ndarray, np.ndarray]:
        pool = np.flatnonzero((self.labels == label) & (self.ids != name))
        if len(pool) > FIRST:
            estimate, _, high = (x[pool] for x in self.bounds(turned))
            first = self.score(pool[np.argpartition(estimate, -FIRST)[-FIRST:]], anchor)
            pool = pool[high >= np.partition(first, -take)[-take]]
        return self.best(pool, self.score(pool, anchor), take)

    def negatives(self, anchor: np.ndarray, turned: np.ndarray, label: int, limits: list[int], least: int, take: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each positive score, the best rows of other labels up to it and from ``least`` percent of it."""
        _, low, high = self.bounds(turned)
        near = (low <= max(limits)) & (100 * high >= least * min(limits))
        pool = np.flatnonzero(near & (self.labels != label))
        scores = self.score(pool, anchor)
        for limit in limits:
            some = (least * limit <= 100 * scores) & (scores <= limit)
            yield self.best(pool[some], scores[some], take)


def _first(found: DataFrame, by: list[str], take: int) -> DataFrame:
    """The first rows of each group by score, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= take)


def hard_negatives(
    rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 5, least: int = 80,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    A score is the inner product of whole-number vectors (``encode_vectors``);
    it must fit in 64 bits.  Ties go to the smaller key.  A negative
    scores from ``least`` percent of the positive's score up to all of it.
    Output: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  A key that repeats counts once, shorter vectors are filled
    up with zeros, and an empty table gives no rows.

    Anchors and rows meet block by block, so a task holds one block of each.
    """
    path = scratch_path(rows.sparkSession, f"codes-{uuid.uuid4().hex}")
    size = max(1, rows.agg(F.max(F.size(vector))).first()[0] or 0)
    encode_vectors(rows, anchors, size, key, label, vector).write.parquet(path)
    # Read for each side, so that a join can tell their columns apart.
    codes, asking = (rows.sparkSession.read.parquet(path) for _ in range(2))
    asking = asking.where("asks").select("id", "label", "whole")
    blocks, turns = (max(1, -(-frame.count() // BLOCK)) for frame in (codes, asking))

    def spread(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return frame.select("*", place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    stored = spread(codes, "block", blocks, "turn", turns)

    def ask(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor", "positive", "positive_score", "other", "score")}
        if table.num_rows and asked.num_rows:
            block, turn = Block(table, size), rotation(size)
            _, first = np.unique(asked["id"].to_numpy(), return_index=True)
            asked = asked.take(pa.array(first))
            whole = _matrix(asked["whole"], size)
            turned = whole @ turn
            limits = asked["limits"].to_pylist() if "limits" in asked.column_names else [None] * len(whole)
            for name, kind, anchor, way, known in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), whole, turned, limits, strict=True):
                if known is None:
                    parts = [((None, None), block.positives(anchor, way, name, kind, positives))]
                else:
                    scores = [x["score"] for x in known]
                    parts = zip([(x["other"], x["score"]) for x in known], block.negatives(anchor, way, kind, scores, least, negatives), strict=True)
                for (positive, limit), (others, scores) in parts:
                    for column, values in zip(found.values(), ([name] * len(others), [positive] * len(others), [limit] * len(others), block.ids[others], scores), strict=True):
                        column.extend(values)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    def search(asked: DataFrame) -> DataFrame:
        asked = spread(asked, "turn", turns, "block", blocks)
        return stored.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInArrow(
            ask, "anchor long, positive long, positive_score long, other long, score long"
        )

    best = _first(search(asking), ["anchor"], positives)
    limits = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("other", "score")).alias("limits"))
    found = _first(search(asking.join(limits, "id")), ["anchor", "positive", "positive_score"], negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
