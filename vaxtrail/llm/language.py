"""Label the languages of mixed text, word by word.

Each word gets a score for every language from its character trigrams.  Its
script leaves only languages written in that script.  A Viterbi pass over the
words of a document, with a penalty for switching, then gives spans of one
language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import fold, read_table

# Trigrams are counted in this many cells, so that a model's size depends on
# the number of languages alone.
CELLS = 1 << 15
# First code points of blocks of scripts; a block ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x1100, "Hangul"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x3040, "Kana"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"),
    (0xFB00, "Other"), (0x20000, "Han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
# A script belongs to a language if at least this share of its words uses it.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 12.0
# Rows whose words are held at once.
SLICE = 2000


@lru_cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _word_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all trigrams of the words, each word's first trigram, script and number of letters."""
    points = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), "<u4").astype(np.uint64)
    cells = (points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D) * 0x9E3779B97F4A7C15
    cells = ((cells & 0xFFFFFFFFFFFFFFFF) >> np.uint64(49)).astype(np.int64)
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    # A trigram around the line break between two words belongs to neither.
    cells[starts[1:] - 1] = CELLS
    inner = points[1:-1].astype(np.int64)
    letter = _letters()[inner]
    block = np.searchsorted([start for start, _ in SCRIPTS], inner, "right") - 1
    script = np.array([NAMES.index(name) for _, name in SCRIPTS])[block]
    return cells, starts, np.maximum.reduceat(np.where(letter, script, -1), starts), np.add.reduceat(letter.astype(np.int64), starts)


def _numbered(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, the word numbers of all texts in a row, and each text's length."""
    seen: dict[str, int] = {}
    rows = []
    for text in texts:
        row = (text or "").lower().split()
        rows.append(np.fromiter((seen.setdefault(w, len(seen)) for w in row), np.int64, len(row)))
    return list(seen), np.concatenate([*rows, np.empty(0, np.int64)]), np.array([len(r) for r in rows])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log probabilities of each cell, and which scripts each language uses.

    Counts come from every row with a text and a language.  At most ``CELLS``
    sums per language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            for name in sorted(set(langs)):
                total = np.zeros(CELLS + 1 + len(NAMES), np.int64)
                texts = batch.column(0).filter(pa.array(langs == name)).to_pylist()
                for i in range(0, len(texts), SLICE):
                    words, numbers, _ = _numbered(texts[i : i + SLICE])
                    if not words:
                        continue
                    often = np.bincount(numbers, minlength=len(words))
                    cells, starts, scripts, _ = _word_parts(words)
                    times = np.repeat(often, np.diff([*starts, len(cells)]))
                    total[: CELLS + 1] += np.bincount(cells, times, CELLS + 1).astype(np.int64)
                    total[CELLS + 1 :] += np.bincount(scripts[scripts >= 0], often[scripts >= 0], len(NAMES)).astype(np.int64)
                (used,) = total.nonzero()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "cell", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text), F.col(lang))
    sums = known.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(sums["lang"].to_pylist()))
    table = np.zeros((len(langs), CELLS + 1 + len(NAMES)))
    rows = np.searchsorted(langs, sums["lang"].to_numpy()) if langs else []
    table[rows, sums["cell"].to_numpy()] = sums["n"].to_numpy()
    cells, scripts = table[:, :CELLS] + 0.5, table[:, CELLS + 1 :]
    chance = np.log(cells / cells.sum(1, keepdims=True))
    chance = np.hstack([chance, np.zeros((len(langs), 1))])
    return langs, chance.T.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over many sequences at once: the chosen column for every row of ``scores``."""
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for step, n in enumerate(alive):
        now = total[:n]
        best = now.argmax(1)
        switch = now[np.arange(n), best][:, None] - penalty
        at = starts[:n] + step
        came[at] = np.where(now >= switch, own, best[:, None])
        total[:n] = np.maximum(now, switch) + scores[at]
    path = np.empty(len(scores), np.int16)
    state = total.argmax(1).astype(np.int16)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def label_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Main language and language spans of every row: ``key, lang_pred, score, spans``.

    ``spans`` lists runs of words (first word, number of words, language).
    The main language holds the most letters, on a tie the one first in
    order, and ``score`` is its share of letters.  A text that is null or has
    no letter gets ``und``, score 0 and no spans; so does every text if the
    model knows no language.  Repeated rows are kept.
    """
    langs, chance, scripts = model
    shared = docs.sparkSession.sparkContext.broadcast((np.array([*langs, "und"]), chance, scripts))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chance, uses = shared.value
        n_langs = len(names) - 1
        for whole in batches:
            for offset in range(0, whole.num_rows, SLICE):
                batch = whole.slice(offset, SLICE)
                words, numbers, lengths = _numbered(batch.column(1).to_pylist())
                result = [("und", 0.0, [])] * batch.num_rows
                if words and n_langs:
                    cells, starts, script, letters = _word_parts(words)
                    scores = np.add.reduceat(chance[cells], starts)
                    allowed = uses.T[script] | ~uses.any(0)[script][:, None]
                    scores = np.where(script[:, None] < 0, 0, np.where(allowed, scores, scores.min(1, keepdims=True) - 2 * SWITCH_PENALTY))
                    path = best_path((scores - scores.max(1, keepdims=True))[numbers], lengths, SWITCH_PENALTY)
                    letters = letters[numbers]
                    end = 0
                    for i, n in enumerate(lengths):
                        start, end = end, end + n
                        own, weight = path[start:end], letters[start:end]
                        if weight.any():
                            share = np.bincount(own, weight, n_langs) / weight.sum()
                            cuts = np.flatnonzero(np.diff(own, prepend=-1))
                            spans = [
                                {"word": int(a), "words": int(b - a), "lang": names[own[a]]}
                                for a, b in zip(cuts, [*cuts[1:], n], strict=True)
                            ]
                            result[i] = (names[share.argmax()], float(share.max()), spans)
                pred, score, spans = zip(*result, strict=True)
                kind = pa.list_(pa.struct([("word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)],
                    ["key", "lang_pred", "score", "spans"],
                )

    schema = f"key {docs.schema[key].dataType.simpleString()}, lang_pred string, score double, spans array<struct<word:int,words:int,lang:string>>"
    return docs.select(F.col(key), F.col(text)).mapInArrow(label, schema).withColumnRenamed("key", key)


def document_languages(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """Predicted language of every document; one fold of five is held out of the learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_languages(docs.where(fold("doc_id", folds) != 0))
    labelled = label_languages(docs, model)
    return labelled.select("doc_id", (fold("doc_id", folds) == 0).alias("held_out"), "lang_pred", "score", "spans")
