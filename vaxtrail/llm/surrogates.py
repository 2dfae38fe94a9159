"""Replace personal data by keyed surrogates of the same type and format.

A surrogate is the entity's image under a keyed permutation of everything
with its format: digits stay digits, letters keep case, script and being a
vowel or not, and punctuation stays in place.  Equal entities get equal
surrogates wherever they occur, different ones never share one, and no table
of entities is needed.  Each part of a person's name has its own surrogate,
also where it stands alone in the same text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import read_table, slices

# Titles that announce a person; they stay, so the name's gender still fits.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Sr Don Doña г-н г-жа".split()
NAME = r"[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+"
PATTERNS = {
    # Each run of characters is read once; addresses joined by "+" are one entity.
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++(?:\+[\w.+-]*+@[\w-]++(?:\.[\w-]++)++)*+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?i:password|token)[\"']?[ \t]*(?:[:=]=?|=>)[ \t]*[\"']?"
    r"(?P<value>(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?:(?<==)|(?<== )|(?![a-zA-Z]{1,5}(?![^\s,;.])))[^\s\"']+)",
    "iban": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]|\.\d)",
    "person": "(?:" + "|".join(rf"(?<=\b{t}{dot} )" for t in TITLES for dot in ("", r"\.")) + f"){NAME}(?:[ -]{NAME}){{0,2}}",
}
ENTITY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in PATTERNS.items()))
ARTICLES = "".join(rf"(?<!\b{a} )" for word in ("the", "a", "an") for a in (word, word.capitalize()))
# A text without any of these has no entity: most texts end here.
HINT = re.compile(r"@|\d[\d ().-]{5}|AKIA|(?i:password|token)[\"']?[ \t]*[:=]|\b(?:" + "|".join(TITLES) + r")\b")

# Sets within which characters are exchanged.
ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóú", "àèìòù", "äöü", "âêîôû", "ÁÉÍÓÚ", "ÄÖÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
]
# Characters that one permutation exchanges, at most.
BLOCK = 100
# For examples and tests; real data needs a secret key of its own.
EXAMPLE_KEY = b"public example key"
PLACE = {char: (alphabet, i) for alphabet in ALPHABETS for i, char in enumerate(alphabet)}


def _permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, walked until it lands inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    length = half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            message = f"{tweak}|{size}|{turn}|{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(message, key=key, digest_size=min(64, length)).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def surrogate(entity: str, kind: str, key: bytes) -> str:
    """The keyed surrogate of one entity.

    It differs from the entity, and from the surrogate of every other entity
    of the same type.
    """
    fixed = 0
    if kind == "address":
        parts = [int(x) for x in entity.split(".")]
        if max(parts) < 256:
            number = int.from_bytes(bytes(parts), "big")
            return ".".join(map(str, _moved(number, 1 << 32, key, kind).to_bytes(4, "big")))
    if kind == "phone" and entity[0] == "+":
        fixed = re.match(r"\+\d{1,3}?(?=[ .(-])|\+", entity).end()
    if kind == "secret" and entity.startswith("AKIA"):
        fixed = 4
    if kind == "iban":
        # The country stays.
        fixed = 2
    if kind == "email":
        # The last label of the domain is public.
        return _exchange(entity, 0, entity.rindex("."), key, kind)
    if kind == "person":
        return re.sub(r"[^ -]+", lambda part: _name_part(part[0], key), entity)
    if kind == "card" and _check_digit(entity[:-1]) == entity[-1]:
        changed = _exchange(entity, 0, len(entity) - 1, key, kind + "+")
        return changed[:-1] + _check_digit(changed[:-1])
    return _exchange(entity, fixed, len(entity), key, kind)


def _name_part(part: str, key: bytes) -> str:
    """The surrogate of one part of a name; the last letter stays if it can, as it often carries the gender."""
    new = _exchange(part, 0, len(part) - (part[-1].lower() in "aoeаоеяй"), key, "person")
    return new if new != part else _exchange(part, 0, len(part), key, "person")


def _moved(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation without fixed points: the next number in a keyed order of all numbers."""
    return _permute((_permute_back(number, size, key, tweak) + 1) % size, size, key, tweak)


def _permute_back(value: int, size: int, key: bytes, tweak: str) -> int:
    """The inverse of ``_permute``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    length = half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(6)):
            message = f"{tweak}|{size}|{turn}|{left}".encode()
            mixed = int.from_bytes(hashlib.blake2b(message, key=key, digest_size=min(64, length)).digest(), "big")
            left, right = right ^ (mixed & mask), left
        value = left << half | right
        if value < size:
            return value


def _exchange(entity: str, start: int, end: int, key: bytes, kind: str) -> str:
    """Exchange the characters from ``start`` to ``end`` within their alphabets.

    Long entities are exchanged in blocks.  What stood before a block enters
    its permutation, so different entities still have different surrogates.
    """
    out, before = [entity[:start]], hashlib.blake2b(key=key, digest_size=16)
    for at in range(start, end, BLOCK):
        block = entity[at : min(at + BLOCK, end)]
        out.append(_exchange_block(block, key, kind if at == start else f"{kind}|{before.hexdigest()}"))
        before.update(block.encode())
    return "".join(out) + entity[end:]


def _exchange_block(entity: str, key: bytes, tweak: str) -> str:
    places = [PLACE.get(c) for c in entity]
    number, size = 0, 1
    for place in places:
        if place:
            number, size = number * len(place[0]) + place[1], size * len(place[0])
    if size < 2:
        return entity
    number = _moved(number, size, key, tweak)
    out = []
    for char, place in zip(reversed(entity), reversed(places), strict=True):
        if place:
            number, i = divmod(number, len(place[0]))
            char = place[0][i]
        out.append(char)
    return "".join(reversed(out))


def _check_digit(number: str) -> str:
    """The Luhn digit that completes a card number."""
    digits = [int(c) for c in number if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[::-2]]
    return str(-(sum(doubled) + sum(digits[-2::-2])) % 10)


def _entities(text: str) -> list[tuple[str, int, int]]:
    """Type, start and end of the entities of a text, in order."""
    # Of a secret with its key word, only the value counts.
    found = [(m.lastgroup, *m.span("value" if m["value"] else 0)) for m in ENTITY.finditer(text)]
    names = {part for kind, start, end in found if kind == "person" for part in re.split("[ -]", text[start:end])}
    if not names:
        return found
    # People named once are meant wherever a part of their name stands, also in capitals; but not after
    # an article, and not where the text also has the part as an ordinary word.
    lower = {n.lower(): n for n in names}
    names -= {lower[w] for w in set(re.findall(r"[^\W\d_]+", text)) & lower.keys()}
    if not names:
        return found
    mention = re.compile(ARTICLES + r"(?<![^\W_])(?:" + "|".join(sorted(names | {n.upper() for n in names})) + r")(?![^\W_])")
    gaps = zip([0, *(end for *_, end in found)], [*(start for _, start, _ in found), len(text)], strict=True)
    return sorted(found + [("person", *m.span()) for gap in gaps for m in mention.finditer(text, *gap)], key=lambda x: x[1])


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """A text with surrogates, and type, start and length of each in the new text."""
    if not HINT.search(text):
        return text, []
    out, found, end, size = [], [], 0, 0
    for kind, start, stop in _entities(text):
        new = surrogate(text[start:stop], kind, key)
        size += start - end
        out += [text[end:start], new]
        found.append((kind, size, len(new)))
        size += len(new)
        end = stop
    return "".join([*out, text[end:]]), found


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", entities: str = "entities") -> DataFrame:
    """All rows with surrogates in ``text`` and a new column ``entities`` (type, start, length).

    Null texts stay null with no entities; all other columns and repeated
    rows are kept.  An older column of the name in ``entities`` is replaced.
    The time for a text grows with its length, also without white space.
    ``key`` (up to 64 bytes) must stay secret: it alone links surrogates to
    entities.
    """
    names = [c for c in docs.columns if c.lower() != entities.lower()]
    at = names.index(text)
    found = pa.list_(pa.struct([("type", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = [(None, []) if t is None else replace_entities(t, key) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in results], pa.string())
            spans = [[{"type": k, "start": s, "length": n} for k, s, n in e] for _, e in results]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, found)], [*names, entities])

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(replace, f"{fields}, `{entities}` array<struct<type:string,start:int,length:int>>")


def document_surrogates(spark: SparkSession, sf_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document with surrogates for its personal data, and where they are."""
    return pseudonymise(read_table(spark, sf_dir, "documents"), key).select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities"
    )
