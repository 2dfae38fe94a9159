"""Score texts by a word bigram model with deleted interpolation.

Maximum-likelihood estimates of a word after its predecessor, of the word
alone and of any word are mixed.  The weights depend on how often the
predecessor was seen and are learned by expectation-maximisation on counts
deleted from the training texts for that purpose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.exchange import answer, chunked, totals, with_answers
from vaxtrail.llm.text import fold, read_table

HELD_OUT, DELETED, TRAIN = 0, 1, 2
END, START = np.uint64(0x5D588B656C078965), np.uint64(0x9E6C63D0876A9A47)
# Predecessors are put into buckets by the binary logarithm of their count.
BUCKETS = 40
# Width of the bins, in decimal logarithms, in which EM sees the estimates.
BIN = 0.05


def _tokens(ids: list, texts: list[str | None]) -> tuple[object, int]:
    """A chunk's distinct word hashes, its tokens as places among them, and text lengths."""
    seen: dict[bytes, int] = {}
    rows = []
    for text in texts:
        words = (text or "").encode().lower().split()
        rows.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint32, len(words)))
        rows.append(np.array([0xFFFFFFFF], np.uint32))
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, seen), END], np.uint64)
    tokens = np.concatenate(rows)
    tokens[tokens == 0xFFFFFFFF] = len(seen)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    lengths = np.array([len(r) + 1 for r in rows[::2]])
    return (ids, vocabulary, place[tokens].astype(np.uint32), lengths), len(vocabulary) + len(tokens)


def _bigrams(vocabulary: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bigram hashes and each token's place among them."""
    words = vocabulary[tokens]
    before = np.concatenate([[START], words[:-1]])
    before[np.cumsum(lengths)[:-1]] = START
    keys = (before * np.uint64(0x9E3779B97F4A7C15)) ^ words
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(keys, return_inverse=True)


def _ask(role: int, data: tuple):
    _, vocabulary, tokens, lengths = data
    keys, place = _bigrams(vocabulary, tokens, lengths)
    for kind, known, places in ((1, vocabulary, tokens), (2, keys, place)):
        counts = np.zeros((len(known), 2), np.int64)
        if role != HELD_OUT:
            counts[:, int(role == DELETED)] = np.bincount(places, minlength=len(known))
        yield kind, known, counts


def _estimates(data: tuple, answers: dict[int, np.ndarray], all_counts: bool, ends: int):
    """For every token: its count, its predecessor's, and the pair's."""
    _, vocabulary, tokens, lengths = data
    _, place = _bigrams(vocabulary, tokens, lengths)
    one, two = (answers[k].reshape(-1, 2) for k in (1, 2))
    one, two = (x.sum(1) if all_counts else x[:, 0] for x in (one, two))
    own = one[tokens]
    before = np.concatenate([[ends], own[:-1]])
    before[np.cumsum(lengths)[:-1]] = ends
    return own, before, two[place]


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)


def _learn_weights(bins: list, n: int, distinct: int) -> np.ndarray:
    """EM for the weights of each bucket: pair, word, any word."""
    weights = np.full((BUCKETS, 3), [0.3, 0.6, 0.1])
    weights[0] = [0.0, 0.9, 0.1]
    if bins:
        bucket, pair, word, count = np.array(bins).T
        chances = np.stack([np.where(pair > -999, 10.0 ** (pair * BIN), 0), np.where(word > -999, 10.0 ** (word * BIN), 0),
                            np.full(len(pair), 1 / (distinct + 1))], 1)
        for _ in range(50):
            shares = weights[bucket] * chances
            shares *= (count / shares.sum(1))[:, None]
            # A few made-up tokens keep every weight above zero.
            sums = 0.5 * np.array([[0.01, 0.9, 0.09]]) + np.stack([np.bincount(bucket, s, BUCKETS) for s in shares.T], 1)
            weights = sums / sums.sum(1, keepdims=True)
        weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(rows: DataFrame, key_type: str) -> DataFrame:
    """Score rows ``id, text, role`` by a model of those that are not held out.

    Output: id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Words are lower-cased (A-Z) and every text ends with an end token.  Null
    texts are empty; repeated rows count and are scored each for itself.  An
    empty model, from no training rows, gives all words the same chance.
    """
    chunks = chunked(rows, _tokens)
    answers = answer(chunks, _ask, np.add)
    kept, deleted, distinct = totals(answers, 1, 2)
    roles = {r["role"]: r["n"] for r in rows.groupBy("role").agg(F.count("*").alias("n")).collect()}
    n, texts = kept + deleted, (roles.get(TRAIN, 0), roles.get(TRAIN, 0) + roles.get(DELETED, 0))

    def count_bins(_role: int, data: tuple, given: dict[int, np.ndarray]) -> pa.Table:
        own, before, pair = _estimates(data, given, False, texts[0])
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = [np.where(a > 0, np.round(np.log10(a / np.maximum(b, 1)) / BIN), -999) for a, b in ((pair, before), (own, kept))]
        found, times = np.unique(np.stack([_bucket(before), *logs], 1).astype(np.int64), axis=0, return_counts=True)
        return pa.table({"bucket": found[:, 0], "pair": found[:, 1], "word": found[:, 2], "n": times})

    # The bins are few, whatever the number of texts.
    binned = with_answers(chunks.where(F.col("role") == DELETED), answers, count_bins, "bucket long, pair long, word long, n long")
    bins = [tuple(r) for r in binned.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()]
    weights = _learn_weights(bins, n, distinct)
    kind = pa.schema([("id", {"int": pa.int32(), "bigint": pa.int64()}.get(key_type, pa.string()))]).field(0).type

    def score(role: int, data: tuple, given: dict[int, np.ndarray]) -> pa.Table:
        ids, _, _, lengths = data
        own, before, pair = _estimates(data, given, True, texts[1])
        mix = weights[np.minimum(_bucket(before), BUCKETS - 1)]
        chance = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * own / max(n, 1) + mix[:, 2] / (distinct + 1)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((own + 0.1) / (n + 0.1 * (distinct + 1)))
        return pa.table({
            "id": pa.array(ids, kind), "held_out": pa.array([role == HELD_OUT] * len(ids)), "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat((own > 0).astype(np.int64), starts), "train_tokens": np.full(len(ids), n, np.int64),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts),
        })

    schema = f"id {key_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_answers(chunks, answers, score, schema)


def document_scores(spark: SparkSession, sf_dir: str, folds: int = 10) -> DataFrame:
    """Log probability of every document; one fold of ten is held out, another one sets the weights."""
    docs = read_table(spark, sf_dir, "documents")
    role = F.when(fold("doc_id", folds) == 0, HELD_OUT).when(fold("doc_id", folds) == 1, DELETED).otherwise(TRAIN)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return score_texts(docs.select(F.col("doc_id").alias("id"), "text", role.cast("int").alias("role")), kind).withColumnRenamed("id", "doc_id")
