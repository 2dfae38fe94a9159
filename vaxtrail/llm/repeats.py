"""Remove passages that an earlier document holds, by prefix-free parsing.

A rolling hash picks trigger positions from the text alone, so that equal
passages are cut into equal phrases wherever they stand.  Every window of 50
bytes belongs to exactly one phrase, the one around the trigger with the
least hash inside the window.  The dictionary of distinct phrases settles
most windows at once: a phrase seen in an earlier document is a repeat as a
whole.  Only phrases that are new but share their trigger with others have
their windows put in order and looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.exchange import answer, chunked, rebuilt, with_answers
from vaxtrail.llm.text import read_table

WINDOW = 50
# Bytes of a trigger, and trigger positions inside a window.
TRIGGER = 20
PLACES = WINDOW - TRIGGER + 1
FACTOR = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
# Windows of a text that are hashed at a time, and text of a chunk in bytes.
SEGMENT = 1 << 18
CHUNK_BYTES = 4_000_000
# Rows without an id come after all others.
LAST = 1 << 62


def _power(n: int) -> np.uint64:
    return np.uint64(pow(FACTOR, n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of all triggers and all windows, from those of half the length."""
    powers, length = {1: BYTES[text]}, 1
    while length < 32:
        half = powers[length]
        powers[2 * length] = half[:-length] * _power(length) + half[length:]
        length *= 2
    trigger = powers[16][: len(text) - TRIGGER + 1] * _power(4) + powers[4][16:]
    n = len(text) - WINDOW + 1
    window = powers[32][:n] * _power(18) + powers[16][32 : 32 + n] * _power(2) + powers[2][48 : 48 + n]
    return _mix(trigger), _mix(window)


def parse(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Of the phrases in each segment of a text: first and last window, trigger hash and own hash.

    A phrase that crosses the end of a segment is cut in two; each window
    still belongs to one phrase.
    """
    raw = np.frombuffer(text, np.uint8)
    for start in range(0, len(raw) - WINDOW + 1, SEGMENT):
        trigger, window = _hashes(raw[start : start + SEGMENT + WINDOW - 1])
        # The least hash with its place; on a tie the first place wins.
        least = (trigger & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(trigger), dtype=np.uint64)
        size = 1
        while 2 * size <= PLACES:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = PLACES - size
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        shape = ((last - first) * 64 + at[first] - first).astype(np.uint64)
        # A phrase is shorter than two windows: its first and last one cover it.
        phrase = _mix(_mix(window[first] + shape) * np.uint64(3) + window[last])
        yield first + start, last + start, trigger[at[first]], phrase


def _phrases(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of all phrases of a chunk: number of the text, first and last window, trigger hash and own hash."""
    none = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    found = [(np.full(len(part[0]), i), *part) for i, text in enumerate(texts) for part in parse(text)]
    return tuple(np.concatenate(column) for column in zip(none, *found, strict=True))


def _holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest and the largest id of each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], ids[starts], ids[np.append(starts[1:], len(keys))[: len(starts)] - 1]


# Answers: an earlier text holds the key; another chunk does.
EARLIER, SHARED = 1, 2


def _reply(own: np.ndarray, smallest: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    return (smallest < own)[:, 0] * EARLIER + (chunks > 1) * SHARED


def _held_earlier(keys: np.ndarray, ids: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """Whether a text with a smaller id holds each key, in this chunk or another."""
    known, smallest, _ = _holders(keys, ids)
    at = np.searchsorted(known, keys)
    return (answers[at] & EARLIER > 0) | (smallest[at] < ids)


def _numbers(ids: list) -> np.ndarray:
    return np.array([LAST if i is None else i for i in ids], np.int64)


def _build(ids: list, texts: list[str | None]) -> tuple[object, int]:
    data = [(t or "").encode() for t in texts]
    # One phrase and one trigger for each 16 bytes, about.
    return (ids, data), sum(map(len, data)) // 8


def _ask_phrases(_role: int, data: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ids, texts = data
    numbers, _, _, triggers, phrases = _phrases(texts)
    known = np.unique(triggers)
    yield 1, known, np.zeros((len(known), 1), np.int64)
    known, smallest, _ = _holders(phrases, _numbers(ids)[numbers])
    yield 2, known, smallest[:, None]


def _runs(numbers: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Rows of text number, first and last window; neighbours are joined."""
    starts = np.flatnonzero(np.append(True, (numbers[1:] != numbers[:-1]) | (first[1:] != last[:-1] + 1))[: len(numbers)])
    ends = np.append(starts[1:], len(numbers))[: len(starts)] - 1
    return np.stack([numbers[starts], first[starts], last[ends]], 1)


def _settle(data: tuple, given: dict[int, np.ndarray]) -> tuple[object, int]:
    """Runs of windows that are repeats, and of those still open, with the number of the latter."""
    ids, texts = data
    numbers, first, last, triggers, phrases = _phrases(texts)
    owners, none = _numbers(ids)[numbers], np.empty(0, np.int64)
    repeat = _held_earlier(phrases, owners, given.get(2, none))
    known, smallest, largest = _holders(triggers, owners)
    # A trigger seen in one text only has nothing to repeat.
    shared = (given.get(1, none) & SHARED > 0) | (smallest < largest)
    undecided = ~repeat & shared[np.searchsorted(known, triggers)]
    settled, unsettled = (_runs(numbers[x], first[x], last[x]) for x in (repeat, undecided))
    return (ids, texts, settled, unsettled), int((unsettled[:, 2] - unsettled[:, 1] + 1).sum())


def _open_windows(texts: list[bytes], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and hash of all windows in runs."""
    sizes = runs[:, 2] - runs[:, 1] + 1
    before = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(runs[:, 1] - before, sizes)
    hashes = [np.empty(0, np.uint64)]
    # The bytes of many runs are hashed in one go; windows across two runs are left out.
    pieces = np.cumsum(sizes + WINDOW - 1) // SEGMENT
    for part in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(pieces)) + 1):
        if len(part):
            joined = b"".join(texts[i][first : last + WINDOW] for i, first, last in runs[part].tolist())
            gaps = np.repeat(np.arange(len(part)) * (WINDOW - 1), sizes[part])
            hashes.append(_hashes(np.frombuffer(joined, np.uint8))[1][np.arange(len(gaps)) + gaps])
    return np.repeat(runs[:, 0], sizes), places, np.concatenate(hashes)


def _ask_windows(_role: int, data: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ids, texts, _, runs = data
    numbers, _, windows = _open_windows(texts, runs)
    known, smallest, _ = _holders(windows, _numbers(ids)[numbers])
    yield 3, known, smallest[:, None]


RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _cut(_role: int, data: tuple, given: dict[int, np.ndarray]) -> pa.Table:
    """The texts of a chunk without the bytes that repeated windows cover."""
    ids, texts, runs, unsettled = data
    numbers, places, windows = _open_windows(texts, unsettled)
    found = _held_earlier(windows, _numbers(ids)[numbers], given.get(3, np.empty(0, np.int64)))
    runs = np.concatenate([runs, np.stack([numbers, places, places], 1)[found]])
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    edges = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    rows = []
    for i, (key, text) in enumerate(zip(ids, texts, strict=True)):
        mine = runs[edges[i] : edges[i + 1]]
        steps = np.zeros(len(text) + 1, np.int64)
        np.add.at(steps, mine[:, 1], 1)
        np.add.at(steps, mine[:, 2] + WINDOW, -1)
        gone = np.cumsum(steps)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(mine) else text
        rows.append((key, len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RESULT.types, strict=True)], schema=RESULT)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without what documents with smaller keys hold: ``key, n_bytes, n_removed, n_spans, kept``.

    A byte goes if it is covered by a window of 50 bytes that also starts in
    a document with a smaller key; windows are judged on the texts as given.
    ``kept`` is binary, as a cut may fall inside a character.  Keys are whole
    numbers; rows without one come last, and rows with equal keys do not
    shorten each other.  Null and short texts lose nothing.  Other columns
    are not read.  A text of any length is parsed in segments, but must fit
    into a task's memory a few times over.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.lit(0).alias("role"))
    chunks = chunked(rows, _build, CHUNK_BYTES)
    settled = rebuilt(chunks, answer(chunks, _ask_phrases, np.minimum, _reply), _settle)
    windows = answer(settled, _ask_windows, np.minimum, _reply)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_answers(settled, windows, _cut, schema).withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and spans that each document repeats from earlier ones, with a digest of the rest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
