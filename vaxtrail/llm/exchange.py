"""Ask the whole corpus about the keys of a chunk of documents.

Joining every n-gram of every document with a table of n-grams would shuffle
one row for each word.  Instead, documents are packed into chunks, a chunk
sends each of its distinct keys once, as sorted arrays cut by key range, and
gets one answer back for each.  A frequent key costs one entry per chunk, not
one per use, and the traffic is a few bytes per key.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxtrail.session import scratch_path

# Text of a chunk, in bytes; a longer document is a chunk of its own.
CHUNK_BYTES = 8_000_000
# Keys that meet in one task, about.
PART_KEYS = 1_500_000
CHUNK = pa.schema([("chunk", pa.int64()), ("role", pa.int32()), ("keys", pa.int64()), ("data", pa.binary())])
CHUNK_COLUMNS = "chunk long, role int, keys long, data binary"
ANSWERS = "chunk long, kind int, part int, answer binary"


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: equal bytes of all numbers stand together."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def pack(value: object) -> bytes:
    data = pickle.dumps(value, protocol=5)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> object:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True))


def chunked(rows: DataFrame, build: Callable[[list, list[str | None]], tuple[object, int]], size: int | None = None) -> DataFrame:
    """Pack rows ``id, text, role`` into a table of chunks, each of one role.

    ``build(ids, texts)`` gives what a chunk keeps and its number of keys;
    ``size`` is the text of a chunk, in bytes.  The table is written to the shared folder: a task that fails later
    reads the same chunks again.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, roles = (c.to_pylist() for c in batch.columns)
            for role in sorted(set(roles)):
                mine = [i for i, r in enumerate(roles) if r == role]
                ends = np.cumsum([len(texts[i] or "") for i in mine]) // (size or CHUNK_BYTES)
                for piece in np.split(np.array(mine), np.flatnonzero(np.diff(ends)) + 1):
                    data, keys = build([ids[i] for i in piece], [texts[i] for i in piece])
                    number += 1
                    yield pa.RecordBatch.from_pylist([{"chunk": number, "role": role, "keys": keys, "data": pack(data)}], CHUNK)

    path = scratch_path(rows.sparkSession, f"chunks-{uuid.uuid4().hex}")
    rows.mapInArrow(make, CHUNK_COLUMNS).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _cut(chunk: int, asked: Iterator[tuple[int, np.ndarray, np.ndarray]], parts: int) -> Iterator[dict]:
    """Rows of a chunk's questions, one for each kind and key range that has keys."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    for kind, keys, values in asked:
        edges = [0, *np.searchsorted(keys, bounds), len(keys)]
        for part in np.flatnonzero(np.diff(edges)):
            mine = slice(edges[part], edges[part + 1])
            steps = np.diff(keys[mine], prepend=np.uint64(0)).view(np.int64)
            yield {"chunk": chunk, "kind": kind, "part": part, "keys": squeeze(steps), "values": squeeze(values[mine].reshape(-1))}


ASKED = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])
ASKED_COLUMNS = "chunk long, kind int, part int, keys binary, values binary"


def part_count(chunks: DataFrame) -> int:
    return max(1, -(-(chunks.agg(F.sum("keys")).first()[0] or 0) // PART_KEYS))


def _combined(_own: np.ndarray, combined: np.ndarray, _chunks: np.ndarray) -> np.ndarray:
    return combined


def answer(
    chunks: DataFrame, ask: Callable[[int, object], Iterator[tuple[int, np.ndarray, np.ndarray]]], combine: np.ufunc,
    reply: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = _combined,
) -> DataFrame:
    """Combine the values of equal keys over all chunks.

    ``ask(role, data)`` yields (kind, sorted distinct keys, values); values
    have one row per key.  ``reply`` makes a chunk's answer from its own
    values, the combined ones and the number of chunks that hold each key;
    small numbers travel at almost no cost.  The result has, per chunk, kind
    and part, the answers in the order asked, and a row for chunk -1 with the
    sum of the combined values of all keys and how many keys have a value.
    """
    parts = part_count(chunks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, role, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for row in _cut(chunk, ask(role, unpack(data)), parts):
                    yield pa.RecordBatch.from_pylist([row], ASKED)

    def merge(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unsqueeze(k).view(np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        del keys
        values = np.concatenate([unsqueeze(v) for v in table["values"].to_pylist()]).reshape(len(place), -1)
        order = np.argsort(place, kind="stable")
        chunks_of = np.bincount(place)
        merged = combine.reduceat(values[order], np.cumsum(chunks_of) - chunks_of)
        del order, known
        back = [
            squeeze(reply(own, merged[p], chunks_of[p]).reshape(-1))
            for own, p in zip(np.split(values, ends), np.split(place, ends), strict=True)
        ]
        totals = np.array([*merged.sum(0), merged.any(1).sum()])
        n = len(back) + 1
        return pa.table({
            "chunk": pa.array([*table["chunk"].to_pylist(), -1], pa.int64()), "kind": pa.array([table["kind"][0].as_py()] * n, pa.int32()),
            "part": pa.array([table["part"][0].as_py()] * n, pa.int32()), "answer": pa.array([*back, squeeze(totals)], pa.binary()),
        })

    asked = chunks.select("chunk", "role", "data").mapInArrow(send, ASKED_COLUMNS)
    path = scratch_path(chunks.sparkSession, f"answers-{uuid.uuid4().hex}")
    asked.groupBy("kind", "part").applyInArrow(merge, ANSWERS).write.parquet(path)
    return chunks.sparkSession.read.parquet(path)


def totals(answers: DataFrame, kind: int, width: int) -> list[int]:
    """Sums over all keys of a kind: each of the ``width`` combined values, and the keys that have a value."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in unsqueeze(data)], names)

    names = [f"n{i}" for i in range(width + 1)]
    sums = answers.where((F.col("chunk") == -1) & (F.col("kind") == kind)).select("answer")
    found = sums.mapInArrow(read, ", ".join(f"{n} long" for n in names)).agg(*[F.sum(n) for n in names]).first()
    return [x or 0 for x in found]


def _meet(chunks: DataFrame, answers: DataFrame, use: Callable[..., pa.Table], schema: str) -> DataFrame:
    def run(own: pa.Table, given: pa.Table) -> pa.Table:
        parts: dict[int, list] = {}
        for row in sorted(given.select(["kind", "part", "answer"]).to_pylist(), key=lambda r: (r["kind"], r["part"])):
            parts.setdefault(row["kind"], []).append(unsqueeze(row["answer"]))
        known = {k: np.concatenate(v) for k, v in parts.items()}
        return use(own["chunk"][0].as_py(), own["role"][0].as_py(), unpack(own["data"][0].as_py()), known)

    # Totals and answers to other chunks have nothing to meet.
    mine = answers.join(chunks.select("chunk"), "chunk", "left_semi")
    return chunks.select("chunk", "role", "data").groupBy("chunk").cogroup(mine.groupBy("chunk")).applyInArrow(run, schema)


def with_answers(chunks: DataFrame, answers: DataFrame, use: Callable[[int, object, dict[int, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Run ``use(role, data, answers by kind)`` for every chunk."""
    return _meet(chunks, answers, lambda chunk, role, data, given: use(role, data, given), schema)


def rebuilt(chunks: DataFrame, answers: DataFrame, build: Callable[[object, dict[int, np.ndarray]], tuple[object, int]]) -> DataFrame:
    """The chunks with what ``build(data, answers by kind)`` makes of them, and their new number of keys."""

    def run(chunk: int, role: int, data: object, given: dict[int, np.ndarray]) -> pa.Table:
        new, keys = build(data, given)
        return pa.Table.from_pylist([{"chunk": chunk, "role": role, "keys": keys, "data": pack(new)}], CHUNK)

    path = scratch_path(chunks.sparkSession, f"chunks-{uuid.uuid4().hex}")
    _meet(chunks, answers, run, CHUNK_COLUMNS).write.parquet(path)
    return chunks.sparkSession.read.parquet(path)
