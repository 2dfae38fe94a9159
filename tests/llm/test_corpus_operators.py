"""Corpus operators against brute force, exact round trips and made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vaxtrail.llm import (
    contamination, divergence, exchange, interpolation, jaccard, language, pieces, repeats, surrogates, toxicity, urls,
)
from vaxtrail.llm.exchange import squeeze
from vaxtrail.llm.text import words
from vaxtrail.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, spans string"


def _texts(seed: int = 3, n: int = 60) -> list[tuple]:
    """Made-up texts with near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=15))
    rows = []
    for i in range(n):
        if rows and i % 3 == 0:
            text = rng.choice(rows).split(" ")
            text[rng.randrange(len(text))] = "changed"
            text = " ".join(text)
        else:
            text = " ".join(rng.choices(vocabulary, k=rng.randint(20, 60)))
        rows.append(text + (" " + passage if i % 5 == 0 else ""))
    rows += [rows[0], rows[0], "", None, " ", "one", "One", "a b c", "é" * 80, "x " * 3000]
    return [(i, t, "en" if i % 2 else None, None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).cache()


def _shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _components(rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in sets}


# Blocks of all documents, and of about three; keys in one range, and in many.
@pytest.mark.parametrize("block,keys", [(80_000, 16_000_000), (120, 500)])
def test_near_copies_lose_no_link(docs, monkeypatch, block, keys):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "RANGE_BYTES", keys)
    got = {r[0]: (r[1], r[2]) for r in jaccard.near_copies(docs).collect()}
    assert got == _components(_texts())


def test_a_shared_template_fills_no_task(spark, monkeypatch):
    rng, link = random.Random(5), jaccard._link
    template = [f"t{i}" for i in range(90)]
    rows = [(i, " ".join(template + [f"w{rng.randrange(10**9)}" for _ in range(60)])) for i in range(120)]
    rows.append((500, rows[7][1] + " more"))

    def bounded(table):
        assert len(table) <= 60
        return link(table)

    monkeypatch.setattr(jaccard, "BLOCK", 12 * 146)
    monkeypatch.setattr(jaccard, "_link", bounded)
    got = {r[0]: r[2] for r in jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 7 if i == 500 else i for i, _ in rows}


def test_pages_of_one_template_are_not_compared_and_few_other_texts_move(spark, docs, monkeypatch):
    rng, compared, link = random.Random(8), spark.sparkContext.accumulator(0), jaccard._link
    template = [f"t{i}" for i in range(90)]
    rows = [(i, " ".join(template + [f"w{rng.randrange(10**9)}" for _ in range(60)])) for i in range(120)]
    rows.append((500, rows[7][1] + " more"))

    def counted(table):
        compared.add(len(table))
        return link(table)

    monkeypatch.setattr(jaccard, "BLOCK", 12 * 146)
    monkeypatch.setattr(jaccard, "MAX_BROADCAST", 0)
    monkeypatch.setattr(jaccard, "_link", counted)
    got = {r[0]: r[2] for r in jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 7 if i == 500 else i for i, _ in rows}
    assert compared.value == 2
    monkeypatch.setattr(jaccard, "BLOCK", 120)
    assert {r[0]: (r[1], r[2]) for r in jaccard.near_copies(docs).collect()} == _components(_texts())
    wanted = spark.range(0, 100_000, 50)
    kept = jaccard._likely(spark.range(100_000), wanted, wanted.count())
    assert kept.join(wanted, "id").count() == wanted.count() and kept.count() < 12_000


def test_keys_are_not_stored_besides_their_shuffle(spark):
    """Texts without near copies leave little more than a digest each among the checkpoints."""
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))) for i in range(100)]

    def stored():
        root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    checkpoint_root(spark)
    before = stored()
    assert jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("component_id <> doc_id").count() == 0
    assert stored() - before < 200_000


def test_links_follow_the_size_of_a_group(monkeypatch):
    """Near copies share most keys; still their number of links does not grow with the number of ranges."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:at] + ["new"] + base[at:]).encode() for at in rng.sample(range(300), 100)]
    keys = [np.unique(jaccard.part_keys(jaccard.shingle_set(t))) for t in texts]
    ranges, links = 64, 0
    joined = np.arange(len(texts))
    for part in range(ranges):
        start, end = (part << 64) // ranges, ((part + 1) << 64) // ranges - 1
        inside = [k[(k >= np.uint64(start)) & (k <= np.uint64(end))] for k in keys]
        found = jaccard._meet(pa.table({
            "owners": pa.array([[i] for i in range(len(texts))], pa.list_(pa.int64())),
            "keys": [squeeze(np.diff(k, prepend=np.uint64(0)).view(np.int64)) for k in inside],
            "places": [np.zeros(len(k), "<u2").tobytes() for k in inside],
            "sketches": [jaccard._sketch(k).tobytes() for k in keys],
            "start": pa.array([start] * len(texts), pa.decimal128(20)),
        }))
        links += len(found)
        joined = jaccard._joined(joined, found["a"].to_numpy(), found["b"].to_numpy())
    assert (joined == 0).all()
    assert links < 3 * len(texts)


def test_prefix_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    base = np.arange(80)
    sets = list({s.tobytes(): s for s in (np.sort(rng.choice(base, rng.integers(50, 80), replace=False)) for _ in range(60))}.values())
    tree, has = jaccard.PrefixTree(sets), np.zeros(80, np.int64)
    for s in sets:
        has[:] = 0
        has[s] = 1
        want = [i for i, x in enumerate(sets) if 9 * len(np.intersect1d(s, x)) >= 4 * (len(s) + len(x))]
        assert sorted(tree.similar(s, has)) == want


def _without_repeats(rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        windows, gone = [data[k : k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    return want


# All documents in one chunk and key range, and in many.
@pytest.mark.parametrize("size,keys", [(4_000_000, 1_500_000), (900, 200)])
def test_repeats_match_a_byte_by_byte_search(docs, monkeypatch, size, keys):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", size)
    monkeypatch.setattr(exchange, "PART_KEYS", keys)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()}
    assert got == _without_repeats(_texts())


def test_repeats_in_texts_longer_than_a_segment(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=repeats.SEGMENT + 5000))
    rows = [(0, long), (1, "shifted " + long[:100] + "X" + long[200:]), (2, long[-3000:] + "new")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found.collect()} == _without_repeats(rows)


def test_questions_to_key_ranges_follow_the_number_of_keys():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 20, np.uint64))
    rows = [len(list(exchange._cut(1, [(1, keys, np.zeros((20, 1), np.int64))], parts))) for parts in (1, 1000, 100_000)]
    assert rows[0] == 1 and max(rows) <= 20


def test_scores_count_every_token(docs):
    roles = docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 4).cast("int").alias("role")).where("role < 3")
    got = {r["id"]: r for r in interpolation.score_texts(roles, "bigint").collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in _texts() if i % 4 < 3}
    counts = Counter(w for i, row in tokens.items() if i % 4 for w in row)
    for i, row in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(row), sum(w in counts for w in row))
        assert got[i]["train_tokens"] == sum(counts.values()) and got[i]["score"] < 0


def test_token_ids_equal_the_tokenizers(docs):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=pieces.default_model())
    odd = [None, "", " ", "  a", "a  ", "▁x ▁", "a\x00b\n c", "日本 語", "a" * 2000]
    rows = [*enumerate(odd), *[(100 + i, t) for i, t, *_ in _texts()]]
    for r in pieces.encode_texts(docs.sparkSession.createDataFrame(rows, "doc_id long, text string"), pieces.default_model()).collect():
        ids = processor.encode(dict(rows)[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(bytes(r["token_ids"]), "<u4").tolist() == ids and r["decoded"] == processor.decode(ids)


def test_quality_measures_match_plain_counts(docs):
    for r in divergence.quality_verdicts(docs).collect():
        text = dict((i, t) for i, t, *_ in _texts())[r["doc_id"]] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert r["base_failed"] == (len(w) < 10 or 5 * len(covered) > len(w))


def test_questions_are_found_with_other_values(spark):
    item = "A train travels 120 km in 3 hours while Alice reads the long book about old trains and stations"
    rows = [
        (1, "so. A train travels 90 miles in 5 hours while Bobby reads the long book about old trains and stations indeed"),
        (2, "A train travels 5 km in 5 hours while Bob reads the long book about other trains and stations"),
        (3, None), (4, ""), (5, "a train"),
    ]
    got = contamination.find_questions(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["changed"]) for r in got.collect()] == [(1, 7, True)]


def test_letter_case_hides_no_question(spark):
    item = "A train travels 120 km in 3 hours while Alice reads the long book about old trains and stations"
    rows = [(1, f"SO. {item.upper()} INDEED"), (2, item.title()), (3, item.upper().replace("120 KM", "90 MILES").replace("ALICE", "BOBBY")), (4, "SOME OTHER WORDS " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for question in (item, item.upper()):
        got = contamination.find_questions(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
        assert {r["doc_id"]: r["changed"] for r in got.collect()} == {1: False, 2: False, 3: True}


def test_long_words_can_be_common(docs):
    rows = [(i, "Donaudampfschifffahrt und " * 3 + f"w{i}", "de") for i in range(60)] + [(99, "a b a", "en"), (100, None, "en")]
    shares, common = divergence.references(docs.sparkSession.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(shares) == 2 and len(common) == divergence.COMMON_WORDS + 2
    assert common["Donaudampfschifffahrt"] == [3 / 7, 0.0] and common["a"] == [0.0, 2 / 3]


def _found(spark, rows, items):
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): (r["longest_run"], r["changed"]) for r in contamination.find_questions(docs, benchmark).collect()}


@pytest.mark.parametrize("most", [0, contamination.MAX_BROADCAST])
def test_questions_are_found_like_by_a_scan(spark, monkeypatch, most):
    """Both ways of joining find every common run, at its true length."""
    monkeypatch.setattr(contamination, "MAX_BROADCAST", most)
    rng = random.Random(4)
    draw = lambda n: [rng.choice("ab cd ef gh ij kl".split()) + rng.choice("xyz") for _ in range(n)]
    items = [draw(n) for n in (8, 9, 12, 20, 45, 60)]
    rows = []
    for i in range(80):
        item = rng.choice(items)
        start = rng.randrange(len(item))
        rows.append(draw(rng.randrange(20)) + item[start : start + rng.randint(5, 60)] + draw(rng.randrange(20)))

    def longest(a, b):
        best, last = 0, [0] * (len(b) + 1)
        for x in a:
            last = [0] + [last[j] + 1 if x == y else 0 for j, y in enumerate(b)]
            best = max(best, *last)
        return best

    runs = {(i, j): longest(r, item) for i, r in enumerate(rows) for j, item in enumerate(items)}
    want = {(i, j): (n, False) for (i, j), n in runs.items() if n >= min(12, len(items[j]))}
    assert len(want) > 20 and max(want.values())[0] > 40
    assert _found(spark, [(i, " ".join(r)) for i, r in enumerate(rows)], [(j, " ".join(x)) for j, x in enumerate(items)]) == want


def test_a_name_keeps_its_new_value_throughout(spark):
    item = (
        "every morning Alice walks down to the old harbour and Alice counts the boats before breakfast then "
        "at night Alice writes them into a small green book"
    )
    rows = [(1, item.replace("Alice", "Bobby")), (2, item.replace("Alice", "Bobby", 1).replace("Alice", "Carla"))]
    assert _found(spark, rows, [(7, item)]) == {(1, 7): (len(item.split()), True)}


def test_short_questions_are_found_as_sentences(spark):
    items = [(1, "Why?"), (2, "What is 3.5 times 2?"), (3, "Is it so? Who knows?"), (4, "???"), (5, ""), (6, None)]
    rows = [
        (1, "That is why we left."), (2, "He left. WHY? Nobody knows."), (3, "Question: what is 3.5 times 2? Seven"),
        (4, "What is 4.5 times 2?"), (5, "is it so?\nwho knows?"), (6, "Is it so? Nobody knows."), (7, None), (8, "?"),
    ]
    assert _found(spark, rows, items) == {(2, 1): (1, False), (3, 2): (6, False), (5, 3): (5, False)}


def test_surrogates_are_distinct_and_keep_the_format(spark):
    key = b"test"
    numbers = {f"+1 ({a}) 555-{b}" for a in range(200, 240) for b in range(1000, 1040)}
    made = {surrogates.surrogate(n, "phone", key) for n in numbers}
    assert len(made) == len(numbers) and all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", m) for m in made)
    assert all(surrogates.surrogate(n, "phone", key) != n for n in numbers)
    # Made-up personal data.
    text = "Mr. Jon Miller, jon@mail.example.com, again jon@mail.example.com from 10.1.2.3"
    new, found = surrogates.replace_entities(text, key)
    assert [f[0] for f in found] == ["person", "email", "email", "address"]
    assert new[found[1][1] :][: found[1][2]] == new[found[2][1] :][: found[2][2]] and "jon@" not in new
    odd = spark.createDataFrame([(1, None, 2), (1, None, 2), (2, "", 3)], "doc_id long, text string, entities int")
    assert [tuple(r) for r in surrogates.pseudonymise(odd, key).collect()] == [(1, None, []), (1, None, []), (2, "", [])]


def test_later_mentions_of_a_name_fit():
    """Made-up names."""
    text = "Dr. Maria Lopez came. Dr. Lopez, Maria and LOPEZ left; Lopez's car and Lopezia stay."
    new, found = surrogates.replace_entities(text, b"test")
    parts = [new[start : start + length] for kind, start, length in found if kind == "person"]
    first, last = parts[0].split(" ")
    assert parts[1:] == [last, first, last.upper(), last] and first != "Maria" and last != "Lopez"
    assert new == text.replace("Lopezia", "#").replace("Lopez", last).replace("LOPEZ", last.upper()).replace("Maria", first).replace("#", "Lopezia")


@pytest.mark.parametrize("before", ['TOKEN = "', 'token="', "token: ", "Password = ", "password=", '"token": "', "PASSWORD: '"])
def test_secrets_are_found_in_any_spelling(before):
    """Made-up secrets."""
    text = f"see {before}9233A8ECxy{before[-1] if before[-1] in chr(34) + chr(39) else ''} there"
    new, found = surrogates.replace_entities(text, b"test")
    assert "9233A8ECxy" not in new and new.startswith(f"see {before}") and new.endswith(" there")
    assert found == [("secret", 4 + len(before), 10)]


def test_ordinary_words_stay():
    """Made-up names."""
    new, found = surrogates.replace_entities("Mr. Will Brown said it will rain. Will we go? The Brown bag. Brown left.", b"test")
    assert [f[0] for f in found] == ["person", "person"]
    assert new[new.index(" said") :].startswith(" said it will rain. Will we go? The Brown bag. ") and not new.endswith("Brown left.")
    assert surrogates.replace_entities("Token: the unit of text", b"test") == ("Token: the unit of text", [])


def test_numbers_of_persons_and_accounts_are_replaced():
    """Made-up numbers."""
    new, found = surrogates.replace_entities("123-45-6789, DE89 3704 0044 0532 0130 00", b"test")
    assert [f[0] for f in found] == ["social", "iban"]
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4}, DE\d\d( \d{4}){4} \d\d", new) and "3704" not in new


def test_long_secrets_change_throughout():
    """Made-up secrets: equal in all but one place, which is in the first, a middle or the last block."""
    secret = "abcDEF123" * 60
    made = [surrogates.surrogate(s, "secret", b"test") for s in (secret, "x" + secret[1:], secret[:250] + "9" + secret[251:], secret[:-1] + "9")]
    assert len(set(made)) == 4
    assert all(made[0][i : i + 20] != secret[i : i + 20] for i in range(0, 540, 20))


@pytest.mark.parametrize("text", ["x" * 200_000 + " @", "a." * 100_000 + "@", "1 " * 100_000, "token=" + "aB3" * 70_000])
def test_time_follows_the_length_of_a_text(text):
    start = time.process_time()
    surrogates.replace_entities(text, b"test")
    # A quadratic pattern would take minutes.
    assert time.process_time() - start < 10


def test_disguised_words_are_scored(spark):
    """Made-up labels: texts with the word 'stupid' are toxic."""
    rng = random.Random(1)
    plain = "the stone under a river seems old and round while many birds rest near it".split()
    rows = [(i, " ".join(rng.choices(plain, k=12)) + (" stupid" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, "you stup1d stone"), (2, "s t u p i d birds"), (3, "old birds"), (4, None), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert min(got[1], got[2]) > 0.5 > 0.3 > max(got[3], got[4], got[5])
    nothing = toxicity.learn_toxicity(docs.limit(0), labels.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(odd, nothing).collect()} == {0.0}


def test_mostly_disguised_words_are_restored(spark):
    """Made-up disguises, mostly digits or very long, beside words that are written with digits."""
    text = "idiot loser trash stupid the old stone under a river mp3 1980s"
    model = toxicity.learn_characters(spark.createDataFrame([(text,)] * 50, "text string"))
    odd = {"1d10t": "idiot", "l053r": "loser", "7r45h": "trash", f"stup{'1' * 60}d": "stupid", "mp3": "mp3", "1980s": "1980s"}
    assert {w: toxicity.plain_word(w, model) for w in odd} == odd


def test_scores_keep_to_the_rate_of_all_labels(spark, monkeypatch):
    """Made-up labels: a tenth is toxic, and only a quarter of the texts with 'mild' are."""
    monkeypatch.setattr(toxicity, "MAX_LABELLED", 60)
    rng = random.Random(4)
    plain = "the stone under a river seems old and round while many birds rest near it".split()
    rows = [(i, " ".join(rng.choices(plain, k=12)) + (" mild" if i % 10 < 4 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int"))
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).collect()]
    assert "mild" not in model.evidence and 0.05 < sum(scores) / len(scores) < 0.15


def test_languages_of_mixed_texts(spark):
    parts = {"en": "the house and the water with their other things", "de": "das haus und der wagen nicht mit einer schönen", "ru": "дом и вода с другими вещами"}
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(t.split(), k=20)), lang) for lang, t in parts.items() for _ in range(20)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = parts["en"] * 2 + " " + parts["ru"]
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34"), (4, parts["de"])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.label_languages(odd, model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "ru"] and got[4]["lang_pred"] == "de"
    assert [got[i]["lang_pred"] for i in (2, 3)] == ["und", "und"]


def test_url_rules_and_parts(spark):
    rows = [
        (1, "https://WWW.example.com/en/1"), (2, "http://a.example.com/en/1"), (3, "http://x.com/a?b"), (4, "http://x.net/es/"),
        (5, None), (6, "no scheme"), (7, "http://x.org#top"),
    ]
    got = {r["page_id"]: tuple(r)[1:4] for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/"), 2: ("a.example.com", "/en/1", "example.com/en/"), 3: ("x.com", "/a", "com/"),
        4: ("x.net", "/es/", "net/es/"), 5: ("", "", None), 6: ("", "", None), 7: ("x.org", "", None),
    }


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard.near_copies(none).count() == repeats.remove_repeats(none).count() == 0
    assert divergence.quality_verdicts(none).count() == 0
    assert none.select(words(F.col("text"))).count() == 0
