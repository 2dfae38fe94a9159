"""Secrets in texts: rules are looked up in an inverted index of trigrams before any text is searched.

Every text that a rule matches holds certain trigrams, which are derived from
the rule's own pattern.  The documents of these trigrams are intersected, and
only what remains is searched for the rule.  A rule without such trigrams is
searched in every text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import read_table
from vaxtrail.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count when ``group`` holds ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Base rules, then public formats of issued keys.
ASSIGN, ACCESS, HEX = RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
RULES = [
    *RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("map", r"AIza[A-Za-z0-9_-]{35}"),
]

# Strings that a part of a pattern may stand for, at most; beyond it the part demands nothing.
MAX_STRINGS = 64
# Values whose running sum is made in one go.
STRIDE = 256


def _strings(tree: Iterable) -> set[str] | None:
    """All strings that a parsed pattern matches, in lower case; None when there are too many."""
    found = {""}
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            more = _strings(value[-1])
        elif name == "BRANCH":
            sides = [_strings(side) for side in value[1]]
            more = None if None in sides else set().union(*sides)
        elif name == "MAX_REPEAT" and value[1] <= MAX_STRINGS:
            once = _strings(value[2])
            more = once and {"".join(x) for n in range(value[0], value[1] + 1) if len(once) ** n <= MAX_STRINGS for x in product(once, repeat=n)}
            if once and len(once) ** value[1] > MAX_STRINGS:
                more = None
        else:
            more = None
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a text must hold to match: all conditions, each by one of its sets.

    Trigrams are in lower case.  An empty list means that nothing can be
    demanded.
    """
    conditions, run = [], []
    # The parser's own tree of the pattern; a last item closes the last run.
    for item in [*re._parser.parse(pattern), None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in _strings(run)}
        # A string that holds another one's trigrams adds no way to match.
        sets = {s for s in sets if not any(other < s for other in sets)}
        if frozenset() not in sets:
            conditions.append(sorted(sets, key=sorted))
        run = [item] if item is not None and _strings([item]) is not None else []
    return conditions


def trigram_index(docs: DataFrame, trigrams: Sequence[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of the given trigrams, letter case aside: trigram, id; stored once."""
    low = docs.select(F.col(key).alias("id"), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return _stored(low.select(F.explode(held).alias("trigram"), "id"))


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows below the checkpoint folder; read back, Spark knows their size when it plans a join."""
    path = scratch_path(rows.sparkSession, f"secrets-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Intersect postings: ids with the kinds of secrets that their trigrams allow."""
    def allowed(rule: Rule) -> Column:
        met = F.lit(True)
        for sets in trigram_query(rule.pattern):
            one = F.lit(False)
            for trigrams in sets:
                one |= F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "held")) == 0
            met &= one
        return F.when(met, F.lit(rule.kind))

    # A document holds each trigram of the rules once at most.
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    return held.select("id", F.array_compact(F.array(*map(allowed, rules))).alias("kinds")).where(F.size("kinds") > 0)


def _running_sums(values: Column) -> Column:
    """Sums of an array's values up to each of them, in strides so that long arrays stay cheap."""
    def add(sums: Column, value: Column) -> Column:
        return F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + value)

    none = F.array().cast("array<int>")
    starts = F.sequence(F.lit(1), F.size(values), F.lit(STRIDE))
    parts = F.transform(starts, lambda start: F.aggregate(F.slice(values, start, STRIDE), none, add))
    whole = F.aggregate(F.transform(parts, lambda part: F.element_at(part, -1)), F.array(F.lit(0)), add)
    return F.flatten(F.zip_with(parts, F.slice(whole, 1, F.size(starts)), lambda part, before: F.transform(part, lambda v: v + before)))


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """Where a rule matches: structs of start, rule number and end in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    # What lies between the matches gives their places.
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    ends = _running_sums(F.zip_with(gaps, whole, lambda gap, match: F.length(gap) + F.length(match)))
    found = F.filter(F.arrays_zip(ends.alias("end"), whole.alias("whole"), kept.alias("kept")), lambda m: F.length(m["kept"]) >= rule.least)
    spans = F.transform(found, lambda m: F.struct((m["end"] - F.length(m["whole"])).alias("start"), F.lit(number).alias("rule"), m["end"].alias("end")))
    return F.when(F.size(whole) > 0, spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = tuple(RULES), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every row: ``key`` and ``secrets``, structs of start, rule number and end, by start.

    Places count characters from 0.  Null and empty texts have none; matches
    of different rules may overlap.  Rows that share a key, null included, are
    each searched for what any of them may hold, so that repeated keys lose
    nothing.  Other columns are not read.
    """
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    trigrams = sorted({t for rule in indexed for sets in trigram_query(rule.pattern) for s in sets for t in s})
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    if indexed:
        found = _stored(candidates(trigram_index(rows, trigrams, "id", "text"), indexed)).withColumnRenamed("id", "other")
        rows = rows.join(found, F.col("id").eqNullSafe(F.col("other")), "left").select("id", "text", "kinds")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), rule_spans(F.col("text"), rule, i)) if rule in indexed else rule_spans(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    return rows.select(F.col("id").alias(key), F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("secrets"))


def spans_text(secrets: Column, rules: Sequence[Rule]) -> Column:
    """Secrets as text: kind:start:end, joined with commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rule"] == RULES.index(rule))).cast("long").alias(f"n_{rule.kind}")

    base = F.filter("secrets", lambda s: s["rule"] <= RULES.index(HEX))
    return found.select(
        "doc_id", count(ASSIGN), count(ACCESS), count(HEX),
        F.sha2(spans_text(base, RULES), 256).alias("base_sha256"), spans_text(F.col("secrets"), RULES).alias("spans"),
    )
