"""Near copies by the Jaccard similarity of their word shingles, joined in a prefix tree.

Two sets as similar as asked for differ in few shingles.  Cut by hash range into
more parts than that, they agree in a whole part, while a passage that many
documents share hardly ever fills one.  Documents whose parts meet form
clusters; inside a cluster the sets are stored in a tree, common shingles
first, so that near copies share paths.  A search keeps one overlap for all
sets below a node and leaves a branch as soon as what remains cannot reach the
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.exchange import squeeze, unsqueeze
from vaxtrail.llm.text import byte_texts, read_table, slices
from vaxtrail.operators.graph import edge_components
from vaxtrail.operators.graph import joined_labels as _joined
from vaxtrail.operators.graph import ranked as _ranked
from vaxtrail.session import checkpoint_root

SHINGLE = 5
# Similarity 0.8 as whole numbers: 100 * common >= 80 * union, that is
# 9 * common >= 4 * (one size + other size).
COMMON, SIZES = 9, 4
# Text whose keys meet in one task, in bytes.
RANGE_BYTES = 48_000_000
# Shingles of a cluster's documents that are stored in one tree, and those that ask it.
BLOCK = 250_000
# Clustered documents whose places, some 100 bytes each, are sent to every task, at most.
MAX_BROADCAST = 500_000
# Bits, at most, of the filter that stands for more documents than that.
FILTER_BITS = 1 << 28
# Smallest keys of a document that go with it to every range.
SKETCH = 2
# Longest part of a path that is compared before the bound is looked at again.
STRIDE = 48
# Well-linked documents that every document of a group is compared with first.
HUBS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
# A code for each byte: A-Z like a-z, and none for white space.
CODES = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
CODES[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]
CODES[list(b" \t\n\v\f\r")] = 0
# Bytes that are hashed at a time, and the powers of MIX and of its inverse up to there.
PIECE = 1 << 16
INVERSE = pow(int(MIX), -1, 1 << 64)
POWERS, INVERSES = (np.multiply.accumulate(np.full(PIECE, x, np.uint64)) for x in (int(MIX), INVERSE))
# Least sizes of the levels: similar sets are at most one level apart.
LEVELS = [1]
while LEVELS[-1] < 1 << 40:
    LEVELS.append(-(-5 * LEVELS[-1] // 4))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order; A-Z count as a-z.

    A word's hash is its part of a running sum over all bytes, moved to the
    start of the text.
    """
    padded = np.frombuffer(b" %b " % text, np.uint8)
    sums, moves, before = [], [], np.uint64(0)
    for start in range(0, len(padded) - 1, PIECE):
        codes = CODES[padded[start : start + PIECE + 1]]
        inside = codes != 0
        # The last byte before each word, and the last byte of each word.
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        total = codes[:PIECE]
        total *= POWERS[: len(total)]
        if start:
            total *= np.uint64(pow(int(MIX), start, 1 << 64))
            total[:1] += before
        total = np.cumsum(total)
        before = total[-1]
        sums.append(total[edges])
        moves.append(INVERSES[edges] * np.uint64(pow(INVERSE, start, 1 << 64)))
    found, back = np.concatenate(sums), np.concatenate(moves)
    return (found[1::2] - found[::2]) * back[::2]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return np.flatnonzero(first)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(SHINGLE, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total ^= hashes[i : len(hashes) - size + 1 + i]
        total *= MIX
        total ^= total >> np.uint64(29)
    total.sort()
    return total[_starts(total)]


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set's parts; two similar sets have at least one key in common.

    Sets of up to ``most`` shingles that are similar differ in at most 2/9 of
    ``most`` shingles.  Cut by hash range into more parts than that, they
    agree in a whole part.  Similar sets lie in one level of size or in two
    neighbouring ones, so each set is cut for both pairs of levels it is in.
    A set with too few full parts is cut again in another order.
    """
    n = len(shingles)
    level = int(np.searchsorted(LEVELS, n, "right")) - 1
    found = [np.empty(0, np.uint64)]
    for lower in range(max(0, level - 1), level + 1) if n else ():
        most = int(LEVELS[lower + 2]) - 1
        differ = (n + min(5 * n // 4, most)) // COMMON
        parts = np.uint64(2 * most // COMMON * 9 // 8 + 2)
        # One shared sentence can fill a part of one shingle; only tiny sets need these.
        least = 2 if most >= 15 else 1
        for turn in count():
            mixed = np.sort((shingles ^ (shingles >> np.uint64(31))) * np.uint64(2 * turn + 1) * MIX) if turn else shingles
            place = ((mixed >> np.uint64(32)) * parts) >> np.uint64(32)
            starts = _starts(place)
            full = np.append(starts[1:], n) - starts >= least
            kind = np.uint64((lower << 32) + (turn << 40)) + place[starts]
            keys = ((np.add.reduceat(mixed, starts) ^ (kind * MIX)) * MIX)[full]
            found.append((keys ^ (keys >> np.uint64(29))) * MIX)
            if len(keys) > differ:
                break
    return np.concatenate(found)


def _meetings(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their first owner, and distinct pairs of another owner and the first."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    starts = _starts(keys)
    first = np.repeat(owners[starts], np.diff(starts, append=len(keys)))
    pairs = np.unique((owners << 32 | first)[owners != first])
    return keys[starts], owners[starts], np.stack([pairs >> 32, pairs & 0xFFFFFFFF])


def _sketch(keys: np.ndarray) -> np.ndarray:
    """The smallest distinct keys of a document, filled up with the largest number there is."""
    least = np.unique(keys)[:SKETCH]
    return np.pad(least, (0, SKETCH - len(least)), constant_values=np.iinfo(np.uint64).max)


def _sizes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every row's ``id``, number of shingles and a digest of its set; rows without shingles have none."""
    kind = docs.schema[key].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(value) for value in byte_texts(batch.column(1))]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(measure, f"id {kind}, n_shingles long, digest binary")


def _ranges(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keys by range (``part``), with links ``a, b`` that are known already.

    Documents of one batch that share a key are linked at once, and the key is
    sent on for the first of them only: a key that very many documents have
    costs one entry per batch.
    """
    ranges = -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 1) // RANGE_BYTES)
    kind = docs.schema[key].dataType.simpleString()
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column(0)
            keys = [part_keys(shingle_set(value)) for value in byte_texts(batch.column(1))]
            known, place = _ranked(ids.drop_null())
            # Of rows with one id any sketch will do: each holds keys of that id.
            sketches = np.empty((len(known), SKETCH), np.uint64)
            filled = [k for k, there in zip(keys, ids.is_valid().to_pylist(), strict=True) if there]
            if not sum(map(len, filled)):
                continue
            sketches[place] = [_sketch(k) for k in filled]
            found, owners, (a, b) = _meetings(np.concatenate(filled), np.repeat(place, [len(k) for k in filled]))
            cuts = np.searchsorted(found, bounds)
            parts = [(i, k, o) for i, (k, o) in enumerate(zip(np.split(found, cuts), np.split(owners, cuts), strict=True)) if len(k)]
            for turn, (part, k, o) in enumerate(parts):
                own, places = np.unique(o, return_inverse=True)
                # The batch's links are spread over its ranges.
                lists = [known.take(pa.array(x)).to_pylist() for x in (own, a[turn :: len(parts)], b[turn :: len(parts)])]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "keys": pa.array([squeeze(np.diff(k, prepend=np.uint64(0)).view(np.int64))], pa.binary()),
                    "places": pa.array([places.astype("<u2").tobytes()], pa.binary()),
                    "sketches": pa.array([sketches[own].tobytes()], pa.binary()),
                    "start": pa.array([int(bounds[part - 1]) if part else 0], pa.decimal128(20)),
                } | {name: pa.array([x], pa.list_(ids.type)) for name, x in zip(("owners", "a", "b"), lists, strict=True)})

    schema = f"part int, keys binary, places binary, sketches binary, start decimal(20), owners array<{kind}>, a array<{kind}>, b array<{kind}>"
    return docs.select(F.col(key), F.col(text)).mapInArrow(mark, schema)


def _meet(table: pa.Table) -> pa.Table:
    """Links that the keys of one range add between documents.

    Near copies share many keys, so nearly every range could link them.
    Documents that share a key of a lower range are linked there already.  Where
    their sketches tell so, they count as one here, and only a spanning forest
    of what is still apart is returned.
    """
    known, place = _ranked(table["owners"].combine_chunks().flatten())
    keys = np.concatenate([np.cumsum(unsqueeze(k).view(np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()])
    # Most keys have one owner and link nothing; they are left out before the others are sorted with their owners.
    ordered = np.sort(keys)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    met = shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys if len(shared) else np.zeros(len(keys), bool)
    keys = keys[met]
    starts = np.cumsum([0, *pc.list_value_length(table["owners"]).to_pylist()])
    ends = np.cumsum([0, *(len(p) // 2 for p in table["places"].to_pylist())])
    owners = np.concatenate([
        place[np.frombuffer(p, "<u2")[met[end : end + len(p) // 2]] + start]
        for p, start, end in zip(table["places"].to_pylist(), starts, ends, strict=False)
    ])
    sketches = np.frombuffer(b"".join(table["sketches"].to_pylist()), np.uint64)
    below = sketches < np.uint64(int(table["start"][0].as_py()))
    _, _, (a, b) = _meetings(sketches[below], np.repeat(place, SKETCH)[below])
    before = _joined(np.arange(len(known)), a, b)
    _, _, (a, b) = _meetings(keys, owners)
    after = _joined(before, a, b)
    new = np.flatnonzero((before == np.arange(len(known))) & (after != before))
    return pa.table({"a": known.take(pa.array(new)), "b": known.take(pa.array(after[new]))})


def _range_links(table: pa.Table) -> pa.Table:
    """The links of one range, with those that came along."""
    found = _meet(table)
    pa.default_memory_pool().release_unused()
    given = pa.table({c: table[c].combine_chunks().flatten() for c in ("a", "b")})
    return pa.concat_tables([found.cast(given.schema), given])


class PrefixTree:
    """Sets of ranks in ascending order, stored with shared beginnings."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        ordered = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in ordered])
        shared = np.zeros(len(sets) + 1, np.int64)
        for i in range(1, len(sets)):
            n = min(len(ordered[i - 1]), len(ordered[i]))
            differ = ordered[i - 1][:n] != ordered[i][:n]
            shared[i] = differ.argmax() if differ.any() else n
        labels, nodes, level, at = [], [], [(0, len(sets), 0)], 0
        children = []
        # Breadth first, so that a node's children stand side by side.
        while level:
            below = []
            for first, end, depth in level:
                inner = shared[first + 1 : end]
                whole = int(inner.min()) if len(inner) else len(ordered[first])
                to = min(whole, depth + STRIDE)
                labels.append(ordered[first][depth:to])
                nodes.append((first, end, at, to - depth, to))
                at += to - depth
                cuts = [first, end] if to < whole else [first, *(np.flatnonzero(inner == to) + first + 1), end] if len(inner) else []
                children.append((len(level), len(below), max(0, len(cuts) - 1)))
                below += [(a, b, to) for a, b in zip(cuts, cuts[1:], strict=False)]
            done = len(nodes)
            children[done - len(level) :] = [(done + k, n) for _, k, n in children[done - len(level) :]]
            level = below
        self.labels = np.concatenate([*labels, np.empty(0, np.int64)]).astype(np.int64)
        self.first, self.end, self.at, self.length, self.depth = np.array(nodes).T
        self.child, self.children = np.array(children).T
        self.least = np.array([self.sizes[a:b].min() for a, b in zip(self.first, self.end, strict=True)])
        self.most = np.array([self.sizes[a:b].max() for a, b in zip(self.first, self.end, strict=True)])

    def similar(self, ranks: np.ndarray, has: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
        """Numbers of the stored sets similar to ``ranks``; ``has`` flags the ranks it holds.

        With ``wanted``, flags of the stored sets, branches without any of
        them are left out.
        """
        size = len(ranks)
        before = None if wanted is None else np.concatenate([[0], np.cumsum(wanted[self.order])])
        nodes, common = np.zeros(1, np.int64), np.zeros(1, np.int64)
        found = []
        while len(nodes):
            if before is not None:
                some = before[self.end[nodes]] > before[self.first[nodes]]
                nodes, common = nodes[some], common[some]
                if not len(nodes):
                    break
            length = self.length[nodes]
            ends = np.cumsum(length)
            steps = np.arange(ends[-1]) + np.repeat(self.at[nodes] - ends + length, length)
            hits = np.concatenate([[0], np.cumsum(has[self.labels[steps]])])
            common = common + hits[ends] - hits[ends - length]
            # Best case below a node: all that remains of the smaller side is common.
            last = np.where(length > 0, self.labels[np.minimum(self.at[nodes] + length, len(self.labels)) - 1], -1)
            rest = size - np.where(length > 0, np.searchsorted(ranks, last, "right"), common)
            depth = self.depth[nodes]
            other = np.clip(rest + depth, self.least[nodes], self.most[nodes])
            alive = COMMON * (common + np.minimum(rest, other - depth)) >= SIZES * (size + other)
            nodes, common = nodes[alive], common[alive]
            leaf = self.children[nodes] == 0
            found.append(self.first[nodes[leaf]])
            nodes, common = nodes[~leaf], common[~leaf]
            n = self.children[nodes]
            ends = np.cumsum(n)
            common = np.repeat(common, n)
            nodes = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.child[nodes] - ends + n, n)
        return self.order[np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)]


def _link(table: pa.Table) -> pa.Table:
    """Components that links between a group's asking rows and its stored rows make.

    Every row gets the smallest id of its component within the group, and how
    many links to it were looked at.  A set is first compared with the
    best-linked ones; the tree is then searched for the sets that are not in
    its component yet, as further links inside it would tell nothing new.
    """
    ids, asks, stored = (table[c].to_pylist() for c in ("id", "asks", "stored"))
    sets = [shingle_set(t) for t in byte_texts(table["text"].combine_chunks())]
    known, ranks, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place, by_count = np.empty(len(known), np.int64), np.argsort(-often, kind="stable")
    place[by_count] = np.arange(len(known))
    ordered = often[by_count]
    sets = [np.sort(x) for x in np.split(place[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    held = np.flatnonzero(stored)
    component, degree = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def join(i: int, j: int) -> None:
        degree[i] += 1
        degree[j] += 1
        if component[i] != component[j]:
            component[component == component[j]] = component[i]

    if len(held):
        tree, has = PrefixTree([sets[i] for i in held]), np.zeros(len(known), np.int64)
        # The original of many copies has the fewest shingles of its own.
        own = np.array([(ordered[sets[i]] == 1).mean() for i in held]) if len(held) > HUBS else np.zeros(len(held))
        hubs = list(held[np.argsort(own, kind="stable")[:HUBS]])
        for i in np.flatnonzero(asks):
            has[sets[i]] = 1
            for j in hubs:
                if component[i] != component[j] and COMMON * has[sets[j]].sum() >= SIZES * (len(sets[i]) + len(sets[j])):
                    join(i, j)
            for j in held[tree.similar(sets[i], has, component[held] != component[i])]:
                join(i, j)
            has[sets[i]] = 0
            if len(held) > HUBS:
                best = held[degree[held].argmax()]
                if best not in hubs:
                    hubs = [best, *hubs[: HUBS - 1]]
    pa.default_memory_pool().release_unused()
    root = [None] * len(ids)
    for i in sorted(range(len(ids)), key=ids.__getitem__, reverse=True):
        root[component[i]] = ids[i]
    return pa.table([table["cluster"], table["block"], table["id"], pa.array([root[c] for c in component], table["id"].type), pa.array(degree)],
                    ["cluster", "block", "id", "root", "degree"])


def _likely(rows: DataFrame, ids: DataFrame, number: int) -> DataFrame:
    """Rows whose ``id`` is among the ``number`` ids, and few others.

    Every task gets a bitmap of hashed ids, a few bits for each, so that most
    other rows are left out before a shuffle.
    """
    size = min(FILTER_BITS, 16 * max(number, 1 << 11))
    # Bitmap functions count from 1.
    place = F.pmod(F.xxhash64("id"), F.lit(size)) + 1
    bits = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "__bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)


def _by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Components ``node, component`` of documents that share one of their rarest shingles.

    At least 4/5 of a set's shingles are in every similar set.  With all
    shingles in one order, rarest first, two similar sets therefore have one in
    common among the first fifth and one more of each.  Passages that many
    pages share stand last in that order and link nothing by themselves.
    Shingles of one document only are counted but not sorted.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(value) for value in byte_texts(batch.column(1))]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            # Rows with one id can have different texts.
            marks = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            columns = [batch.column(0).take(pa.array(owner)), marks[owner], sizes[owner], np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "mark", "n", "shingle"])

    rows = texts.select("id", "text").mapInArrow(spread, f"id {kind}, mark long, n long, shingle long")
    often = rows.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    shared = rows.join(often, "shingle").groupBy("id", "mark", "n").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    first = F.floor(F.col("n") / 5) + 1 - (F.col("n") - F.size("shared"))
    rare = shared.select("id", F.explode(F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("rare")).select("id", "rare.shingle")
    least = rare.groupBy("shingle").agg(F.min("id").alias("least"))
    return edge_components(rare.join(least, "shingle").select(F.col("id").alias("a"), F.col("least").alias("b")))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near copies: ``key, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest key that a row reaches over links.  Rows
    without words, null texts included, have no shingles and only themselves;
    rows with a null key get no component.  Rows with equal sets are compared
    once.  Clusters of over ``BLOCK`` shingles are formed anew from the rarest
    shingles of their documents; what is still as large is cut into blocks: each is
    joined within itself, then its best-linked document with all blocks, and
    at last every document still outside the cluster's largest component with
    all blocks.  Pairs inside one component need no comparison, so no link
    between components is lost.  The asking documents are cut into blocks too, so
    that a task holds about two blocks however many there are.
    """
    checkpoint_root(docs.sparkSession)
    rows = _sizes(docs, key, text).checkpoint()
    kind = rows.schema["id"].dataType.simpleString()
    first = rows.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first"), F.first("n_shingles").alias("n"))
    # The keys outweigh all else, so they are shuffled once and not stored besides.
    together = edge_components(_ranges(docs, key, text).groupBy("part").applyInArrow(_range_links, f"a {kind}, b {kind}"))
    # Rows with one digest have one set: the first of them stands for all.
    length = first.groupBy(F.col("first").alias("node")).agg(F.max("n").alias("n"))
    clusters = together.join(length, "node").select(F.col("node").alias("id"), F.col("component").alias("cluster"), "n").checkpoint()

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    number = clusters.count()

    def with_texts(places: DataFrame) -> DataFrame:
        """Texts of the documents in ``places``; the other texts are not shuffled."""
        if number <= MAX_BROADCAST:
            return texts.join(F.broadcast(places), "id")
        return _likely(texts, places, number).join(places, "id")

    chained = clusters.groupBy("cluster").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).where(f"n > {BLOCK} and rows > 1").select("cluster").checkpoint()
    if not chained.isEmpty():
        # Shared passages chain pages that are no near copies; the larger the input, the longer the chains.
        again = clusters.join(chained, "cluster", "left_semi")
        parts = _by_rare_shingles(with_texts(again.select("id"))).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
        clusters = clusters.join(chained, "cluster", "left_anti").unionByName(parts.join(again.select("id", "n"), "id")).checkpoint()
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).where("rows > 1").select("cluster", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    schema = f"cluster {kind}, block int, id {kind}, root {kind}, degree long"
    yes, no = F.lit(True), F.lit(False)

    def role(block: Column, turn: Column, asks: Column, stored: Column) -> Column:
        return F.struct(block.alias("block"), turn.alias("turn"), asks.alias("asks"), stored.alias("stored"))

    def linked(places: DataFrame, roles: Column) -> DataFrame:
        """Links within the blocks; ``roles`` says where a document takes part, and how."""
        # Texts are joined last, so that only those of clusters are shuffled.
        members = with_texts(places).select("cluster", "id", "text", F.inline(roles))
        return members.groupBy("cluster", "block", "turn").applyInArrow(_link, schema).checkpoint()

    links = linked(placed.select("id", "cluster", "block"), F.array(role(F.col("block"), F.lit(0), yes, yes)))
    # A cluster of one block is settled; the others' links still have to meet.
    found = links.select(F.col("id").alias("node"), F.col("root").alias("component"), "cluster")
    large = sizes.where("blocks > 1").select("cluster").checkpoint()
    if not large.isEmpty():
        settled, open_links = found.join(large, "cluster", "left_anti"), found.join(large, "cluster", "left_semi")
        edges = open_links.select(F.col("node").alias("a"), F.col("component").alias("b"))
        # Every block is stored once for each turn, a block of asking documents.
        own = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda turn: role(F.col("block"), turn, no, yes))
        turn = F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int")
        everywhere = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: role(block, turn, yes, no))

        def against_all(chosen: DataFrame) -> DataFrame:
            """Links of the chosen documents with every block of their cluster."""
            sized = clusters.select("id", "n").join(chosen.select("id", "cluster"), "id")
            turns = sized.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("turns"))
            wide = placed.where("blocks > 1").join(turns, "cluster").join(chosen.select("id", yes.alias("asking")), "id", "left")
            roles = F.when(F.col("asking"), F.concat(own, everywhere)).otherwise(own)
            return linked(wide.select("id", "cluster", "block", "blocks", "turns", "asking"), roles).select(F.col("id").alias("a"), F.col("root").alias("b"))

        hubs = links.join(large, "cluster").groupBy("cluster", "block").agg(F.max_by("id", F.struct("degree", "id")).alias("id"))
        edges = edges.union(against_all(hubs))
        joined = clusters.join(large, "cluster").join(
            edge_components(edges).withColumnRenamed("node", "id"), "id", "left"
        ).select("id", "cluster", F.coalesce("component", "id").alias("component"))
        largest = joined.groupBy("cluster", "component").count().groupBy("cluster").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest")
        )
        outside = joined.join(largest, "cluster").where("component <> largest").checkpoint()
        if not outside.isEmpty():
            edges = edges.union(against_all(outside))
        found = settled.select("node", "component").union(edge_components(edges))
    found = found.groupBy("node").agg(F.min("component").alias("component"))
    result = rows.join(first, "digest", "left").join(found, F.col("first") == F.col("node"), "left")
    return result.select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and component of near copies of every document."""
    return near_copies(read_table(spark, sf_dir, "documents"))
