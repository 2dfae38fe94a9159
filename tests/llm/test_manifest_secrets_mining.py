"""Manifest proofs, secret scans and hard negatives against brute force on small made-up rows."""

# Every credential, text and vector below is made up for these tests.

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaxtrail.llm import manifest, mining, secrets

COLUMNS = ["doc_id", "source", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _proofs(leaves):
    """The root of a tree and each leaf's siblings, in pairs of those before and after it."""
    paths, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for j, (_, own) in enumerate(run):
                for i in own:
                    paths[i].append(("".join(h for h, _ in run[:j]), "".join(h for h, _ in run[j + 1 :])))
            above.append((_hash(*[h for h, _ in run]), [i for _, own in run for i in own]))
        nodes = above
    return nodes[0][0], paths


def test_manifest_matches_trees_built_by_hand(spark):
    # 273 rows need a third level, one source has a single row, and null and "" are sources of their own.
    sources = ["big"] * 273 + ["b", "b", None, "", "é", "Z"] + ["run"] * 16
    rows = [(i, s, None if i % 9 == 0 else f"Text {i}") for i, s in enumerate(sources)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    # Extra columns with the operator's own names change nothing.
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    docs = docs.withColumn("root", F.lit("x")).withColumn("path", F.lit(1)).withColumn("tree", F.lit(2))
    got = {r["doc_id"]: r for r in manifest.verify_rows(docs, COLUMNS, {"text": "received"}).collect()}
    assert len(got) == len(rows)
    groups = {s: sorted(r for r in rows if r[1] == s) for s in set(sources)}
    trees = {s: _proofs([_leaf(r) for r in g]) for s, g in groups.items()}
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = _proofs([trees[s][0] for s in names])
    for name, top in zip(names, tops, strict=True):
        for row, path in zip(groups[name], trees[name][1], strict=True):
            found, path = got[row[0]], path + top
            folded = _leaf((*row[:2], row[2] and row[2].lower()) if row[0] % 4 == 0 else row)
            for before, after in path:
                folded = _hash(before, folded, after)
            assert (found["leaf"], found["subroot"], found["root"]) == (_leaf(row), trees[name][0], root)
            assert found["proof_sha256"] == _hash(*[part for step in path for part in step])
            assert (found["folded_root"], found["verified"]) == (folded, folded == root)


def test_manifest_of_few_and_repeated_rows(spark):
    schema = "doc_id long, source string, text string"
    assert manifest.verify_rows(spark.createDataFrame([], schema), COLUMNS, {}).collect() == []
    one = manifest.verify_rows(spark.createDataFrame([(1, None, None)], schema), COLUMNS, {}).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == _leaf((1, None, None))
    assert one["proof_sha256"] == _hash()
    same = manifest.verify_rows(spark.createDataFrame([(None, "s", "a")] * 40, schema), COLUMNS, {}).collect()
    assert len(same) == 40 and all(r["verified"] for r in same)


SECRETS = [
    "password = hunter22 and api_key:'abcdef' but token: short",
    "token: token: abcdefgh",  # the first match fails and takes the second word with it
    "PASSWD=Abc/12== \U0001f600 apiKey=\"0123456789abcdef0123456789\" x",
    "AKIA" + "A" * 15 + " AKIA" + "B1" * 8 + " AKIAAKIA" + "C" * 12,
    "0123456789abcdef01234567 0123456789abcdef0123456 " + "f" * 60 + "G",
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18,
    "tokens of appreciation, a secretary: none", "", None, " ", "é" * 100,
    "secret=" * 3 + "abcdefg",
]


def _spans(text, rules):
    found = []
    for number, rule in enumerate(rules):
        pattern = rule.pattern.replace("(?i)", "")
        flags = re.IGNORECASE if pattern != rule.pattern else 0
        for m in re.finditer(pattern, text or "", flags):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_secrets_match_a_full_search(spark):
    texts = SECRETS + [" ".join(random.Random(i).choices([t for t in SECRETS if t], k=6)) for i in range(20)]
    texts.append("token=abcdef " * 2000)  # more matches than one stride of sums holds
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i if i != 3 else None] == _spans(text, secrets.RULES), text
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def test_trigrams_never_exclude_a_match():
    rng = random.Random(2)
    for rule in secrets.RULES:
        query = secrets.trigram_query(rule.pattern)
        for text in SECRETS + ["".join(rng.choices("AKIApi_-key:= tokn", k=40)) for _ in range(200)]:
            low = (text or "").lower()
            if _spans(text, [rule]):
                assert all(any(all(t in low for t in s) for s in sets) for sets in query), (rule.kind, text)
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_query(r"ab(c|d)?x+yz1") == [[frozenset({"yz1"})]]


def _mined(rows, anchors):
    ids, labels, vectors = (np.array(x) for x in zip(*rows, strict=True))
    whole = np.floor(256 * vectors).astype(np.int64)
    for i in np.flatnonzero(ids % anchors == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            for rank, n in enumerate(near[:5], 1):
                yield tuple(map(int, (ids[i], ids[p], rank, ids[n], scores[p], scores[n])))


@pytest.mark.parametrize("block", [mining.BLOCK, 60])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    rows = [(i, i % 3, (centres[i % 6] + 0.4 * rng.standard_normal(20)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(20)]  # equal vectors, so scores tie
    want = sorted(_mined(rows, 4))
    odd = [(None, 1, rows[0][2]), (1000, None, rows[0][2]), (1004, 1, None), (1008, 1, [None] * 20), (1012, 1, [float("nan")] * 20), (1016, 2, [float("inf")] * 20)]
    vectors = spark.createDataFrame(rows + odd + rows[:8], "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect())
    assert want and got == want
    assert mining.hard_negatives(vectors.limit(0), F.col("vec_id") % 4 == 0).collect() == []


def test_bounds_hold_every_score():
    import pyarrow as pa

    rng = np.random.default_rng(6)
    whole = rng.integers(-300, 300, (500, 40))
    turned = whole @ mining.rotation(40)
    block = mining.Block(
        pa.table({
            "id": pa.array(range(500)), "label": pa.array([0] * 500), "whole": pa.array(whole.tolist(), pa.list_(pa.int64())),
            "code": pa.array([c.tobytes() for c in mining._pack(turned > 0)], pa.binary()),
            "along": np.abs(turned).sum(axis=1) / np.sqrt(40), "length": np.linalg.norm(turned, axis=1),
        }), 40,
    )
    for anchor, way in zip(whole[:50], turned[:50], strict=True):
        _, low, high = block.bounds(way)
        scores = whole @ anchor
        assert (low <= scores).all() and (scores <= high).all()
