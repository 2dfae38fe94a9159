"""Toxicity scores of texts whose disguised words are read first.

Disguises (digits and symbols for letters, letters set apart, letters
repeated) are undone by a noisy-channel decoder: every odd word spans a
lattice of possible letters, and the best path under a character model of
the corpus is the restored word.  Restored words and their beginnings then
count as evidence, weighed by how labelled texts use them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import fold, read_table, slices

# Letters that a digit or symbol can stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
# A word of single characters set apart, as in "w.o.r.d".
DOTTED = re.compile(r"(?:[^\W_][._-])+[^\W_]")
EDGES = ".,;:!?\"'()[]{}<>#%&*$|-_"
# The character model counts trigrams in this many cells.
CELLS = 1 << 18
# Lengths of the word beginnings that count as evidence, besides the word.
STEMS = (4, 5)
# Labelled texts the evidence is fitted on, at most, and evidence kept.
MAX_LABELLED = 20_000
MAX_FEATURES = 200_000
# Weight of the overall rate of toxic texts against a feature's own counts.
PRIOR_WEIGHT = 4.0
THRESHOLD = 0.3
# Words a task remembers.
REMEMBERED = 200_000


def _cell(a: str, b: str, c: str) -> int:
    return (ord(a) * 961_748_927 + ord(b) * 982_451_653 + ord(c) * 15_485_863 >> 7) % CELLS


def learn_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log counts of the words' trigrams over all texts, in ``CELLS`` cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for value in batch.column(0).to_pylist():
                seen.update((value or "").lower().split())
            # Words of letters teach how letters follow each other, and words like "mp3" which digits are meant.
            plain = [(w, n) for w, n in seen.items() if w.isalnum() and not w.isdigit()]
            if not plain:
                continue
            line = np.frombuffer(("\n\n" + "\n\n".join(w for w, _ in plain) + "\n").encode("utf-32-le"), "<u4").astype(np.int64)
            cells = (line[:-2] * 961_748_927 + line[1:-1] * 982_451_653 + line[2:] * 15_485_863 >> 7) % CELLS
            times = np.repeat([n for _, n in plain], [len(w) + 2 for w, _ in plain])
            total = np.bincount(cells, times[: len(cells)], CELLS).astype(np.int64)
            (used,) = total.nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    sums = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.full(CELLS, 0.1)
    table[sums["cell"].to_numpy()] += sums["n"].to_numpy()
    return np.log(table).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one.

    The lattice holds, for every character, the letters it may stand for and,
    for symbols, nothing; a letter that repeats its neighbour may be dropped.
    A path's score is the sum of its trigrams' log counts per letter, so that
    longer words are not at a disadvantage.  The word stays as it is if its
    own trigrams are the likelier ones.
    """
    written = word
    # No word needs more than three equal letters in a row.
    word = re.sub(r"(.)\1{3,}", r"\1\1\1", word)
    paths: dict[tuple[str, str], tuple[float, str]] = {("\n", "\n"): (0.0, "")}
    for i, char in enumerate(word):
        letters = DISGUISES.get(char, char if char.isalpha() else "")
        after: dict[tuple[str, str], tuple[float, str]] = {}

        def offer(state: tuple[str, str], score: float, out: str, after=after) -> None:
            if state not in after or score > after[state][0]:
                after[state] = (score, out)

        for (a, b), (score, out) in paths.items():
            for letter in letters:
                offer((b, letter), score + model[_cell(a, b, letter)] - 6.0, out + letter)
            if not letters or not char.isalnum() or (i and word[i - 1] == char):
                offer((a, b), score - 3.0, out)
        # Few paths compete: a lattice state is two letters.
        paths = dict(sorted(after.items(), key=lambda x: -x[1][0])[:64])
    score, best = max(((s + model[_cell(a, b, "\n")], out) for (a, b), (s, out) in paths.items()), default=(0.0, ""))
    line = f"\n\n{word}\n"
    own = sum(model[_cell(*line[i : i + 3])] for i in range(len(word) + 1)) - 6.0 * len(word)
    return written if own > score and not written.isalpha() else best


def _is_odd(word: str) -> bool:
    if word.isalpha():
        return bool(re.search(r"(.)\1\1", word))
    letters = sum(c.isalpha() for c in word)
    return 0 < letters and letters + sum(c in DISGUISES for c in word) == len(word)


def distinct_words(text: str) -> set[str]:
    """Distinct lower-case words of a text; three or more single letters in a row are one more word."""
    words = text.lower().split()
    found = set(words)
    single = [i for i, w in enumerate(words) if len(w) == 1]
    run: list[int] = []
    for i in [*single, -1]:
        if run and i != run[-1] + 1:
            if len(run) > 2:
                found.add("".join(words[j] for j in run))
            run = []
        run.append(i)
    return found


def plain_word(word: str, characters: np.ndarray) -> str:
    """A word without its edges and disguise."""
    if word.isalpha() and not _is_odd(word):
        return word
    if DOTTED.fullmatch(word.strip(EDGES)):
        return re.sub(r"[._-]", "", word.strip(EDGES))
    # A symbol in front may be a letter in disguise.
    bare = word.rstrip(EDGES) if word[0] in DISGUISES else word.strip(EDGES)
    return restore(bare, characters) if _is_odd(bare) else word.strip(EDGES)


def _features(words: set[str]) -> set[str]:
    return words | {w[:n] + "~" for w in words for n in STEMS if len(w) > n}


@dataclass
class ToxicityModel:
    """Character model, evidence and the weights that turn evidence into a probability."""

    characters: np.ndarray
    # Toxic and clean texts with each feature, and of each kind in all.
    evidence: dict[str, tuple[int, int]]
    totals: tuple[int, int]
    weights: np.ndarray

    def odds(self, word: str, own: int | None = None) -> float:
        """The strongest log odds of a word and its beginnings, without a text's own count if its label is given."""
        best = 0.0
        for feature in _features({word}):
            if feature in self.evidence:
                toxic, clean = self.evidence[feature]
                toxic, clean = toxic - (own == 1), clean - (own == 0)
                a, b = toxic / self.totals[0], clean / self.totals[1]
                if a > b:
                    best = max(best, math.log(((toxic + clean) * a + 0.02 * PRIOR_WEIGHT * (a + b)) / ((toxic + clean) * b + PRIOR_WEIGHT * (a + b))))
        return best

    def probability(self, summary: list[float]) -> float:
        """Probability of toxicity; 0 if nothing was learned."""
        return float(1 / (1 + np.exp(-np.clip(self.weights @ summary, -30, 30)))) if len(self.weights) else 0.0

    def summary(self, text: str, seen: dict, own: int | None = None) -> tuple[list[float], list[str]]:
        """The three strongest odds and the number of words, and the words that speak for toxicity.

        ``seen`` remembers words between texts.
        """
        if len(seen) > REMEMBERED:
            seen.clear()
        words, found = distinct_words(text), set()
        for word in words:
            known = seen.get((word, own)) if own is not None else seen.get(word)
            if known is None:
                plain = plain_word(word, self.characters)
                known = seen[word if own is None else (word, own)] = (self.odds(plain, own), plain)
            if known[0] > 0:
                found.add(known)
        ranked = sorted(found, reverse=True)
        top = [o for o, _ in ranked[:3]] + [0.0] * 3
        return [1.0, *top[:3], math.log(max(len(words), 20) / 20)], [w for _, w in ranked]


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[DataFrame, tuple[float, float]]:
    """At most ``MAX_LABELLED`` labelled texts, up to half of each kind, picked by a hash of the key.

    Also returns how many labels a clean and a toxic one of them stand for.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    ranked = known.orderBy(F.xxhash64(key))
    half = MAX_LABELLED // 2
    counts = {r["label"]: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    sample = ranked.where("label = 1").limit(half).union(ranked.where("label = 0").limit(half))
    # The sample's size has a fixed bound, so it can be sent to every task.
    return docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(sample), key).select("text", "label"), (
        max(1.0, counts.get(0, 0) / half), max(1.0, counts.get(1, 0) / half)
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit the character model on all texts and the evidence on labelled ones.

    Evidence of equal texts in a batch counts once.  The last weights come
    from a logistic regression over the same texts, each judged without its
    own count.  Where only some labels of a kind are used, each counts for
    those it stands for, so that scores keep to the rate of toxic texts among
    all labels.  Without both toxic and clean examples nothing is learned and
    every text scores 0.
    """
    characters = learn_characters(docs, text)
    rows, stands_for = _labelled(docs, labels, key, text, label)
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for value, toxic in set(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                words = distinct_words(value or "")
                for word in words:
                    if word not in known:
                        known[word] = plain_word(word, shared.value)
                counts[toxic].update(_features({known[w] for w in words} - {""}))
                counts[toxic][""] += 1
            keys = list(counts[0] | counts[1])
            sums = [pa.array([counts[kind][k] for k in keys], pa.int64()) for kind in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *sums], ["feature", "toxic", "clean"])

    sums = rows.mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Features that are commoner among clean texts, or rare, are no evidence.
    commoner = F.col("toxic") * stands_for[1] > F.col("clean") * stands_for[0]
    kept = sums.where((F.col("toxic") >= 3) & commoner | (F.col("feature") == "")).orderBy(F.desc("toxic"), "feature").limit(MAX_FEATURES)
    evidence = {r["feature"]: (r["toxic"], r["clean"]) for r in kept.toLocalIterator()}
    totals = evidence.pop("", (0, 0))
    model = ToxicityModel(characters, evidence, totals, np.zeros(0))
    if not all(totals):
        return model
    shared_model = docs.sparkSession.sparkContext.broadcast(model)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared_model.value, {}
        for batch in slices(batches):
            found = [
                model.summary(value or "", known, own)[0]
                for value, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    table = rows.mapInArrow(summarise, "x array<double>, label int").toArrow()
    x, y = np.array(table["x"].to_pylist()), table["label"].to_numpy()
    times = np.array(stands_for)[y]
    model.weights = _logistic(x, y, times / times.mean())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; the first column is the constant, and ``times`` weighs the rows."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (y - p)) - penalty @ weights
        weights += np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each text is toxic: ``key, score, words``.

    ``words`` are the restored words that speak for it, the strongest first.
    Null and empty texts are scored like a text without such words.  Rows are
    kept as they are, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in slices(batches):
            scores, words = [], []
            for value in batch.column(1).to_pylist():
                x, found = model.summary(value or "", known)
                words.append(found)
                scores.append(model.probability(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(words, pa.list_(pa.string()))], ["key", "score", "words"]
            )

    schema = f"key {docs.schema[key].dataType.simpleString()}, score double, words array<string>"
    return docs.select(F.col(key), F.col(text)).mapInArrow(score, schema).withColumnRenamed("key", key)


def append_score(docs: DataFrame, model: ToxicityModel, name: str, text: str = "text") -> DataFrame:
    """All rows and columns with the score in a new column ``name``, without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in slices(batches):
            scores = [model.probability(model.summary(value or "", known)[0]) for value in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, `{name}` double")


def document_toxicity(spark: SparkSession, sf_dir: str, folds: int = 4, held: int = 2) -> DataFrame:
    """Toxicity of every document; labels of one fold are held out of the learning."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(fold("doc_id", folds) != held)))
    return scored.select(
        "doc_id", (fold("doc_id", folds) == held).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
