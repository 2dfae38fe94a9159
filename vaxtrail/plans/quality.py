"""Data-quality reports over the raw tables: missing values, keys, references and rules.

Every report is driven by the table specifications in ``vaxtrail.schema``
and computed as one aggregate pass per table; only counts and violating
key values are returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date, shift_months
from vaxtrail.plans.facts import REPAIRED_REPORTS_CTE
from vaxtrail.operators.validation import check_not_null, check_primary_key, check_rules, orphan_counts
from vaxtrail.schema import GENDER_CODES, REFERENCES, SHELF_LIFE_MONTHS, TABLE_ORDER, TABLES
from vaxtrail.sources.tables import tables_of


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_predicates(table: str, df: DataFrame) -> dict[str, Column]:
    """Per column, the test for a missing value in the raw table.

    Flags count as missing unless 0 or 1; raw text dates count as missing
    when they cannot be repaired.
    """
    spec = TABLES[table]
    preds = {}
    for c in spec.column_names():
        if c in spec.flag_columns:
            preds[c] = F.col(c).isNull() | ~F.col(c).isin(0, 1)
        elif c in spec.date_text_columns:
            preds[c] = repair_date(F.col(c)).isNull()
        else:
            preds[c] = F.col(c).isNull()
    return preds


def required_value_violations(spark: SparkSession, source) -> DataFrame:
    """Missing values per required column of the twelve raw tables, zero counts included."""
    t = tables_of(spark, source)
    frames = []
    for name in TABLE_ORDER:
        df = t[name]
        counts = check_not_null(df, missing_predicates(name, df))
        frames.append(counts.select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union_all(frames)


def key_columns(table: str, df: DataFrame) -> list[Column]:
    """The primary-key parts of a raw table, with report dates repaired."""
    spec = TABLES[table]
    return [
        repair_date(F.col(k)).alias(k) if k in spec.date_text_columns else F.col(k)
        for k in spec.key
    ]


def _key_text(parts: list[str]) -> Column:
    texts = []
    for p in parts:
        c = F.col(p)
        texts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws("|", *texts)


def key_violations(spark: SparkSession, source) -> DataFrame:
    """Primary-key values held by two or more rows, or with a missing part, per table.

    key_text joins the parts with '|' (dates as YYYY-MM-DD, a missing part
    as empty text); rows counts repeats; distinct_rows counts distinct whole
    rows.  Diagnosis keys use the repaired report date.
    """
    t = tables_of(spark, source)
    frames = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        raw = t[name]
        keyed = raw.select(*[F.col(c).alias(f"__raw_{c}") for c in raw.columns], *key_columns(name, raw))
        whole = keyed.select(*[F.col(f"__raw_{c}") for c in raw.columns])
        viol = check_primary_key(keyed.select(*spec.key, *whole.columns), list(spec.key))
        frames.append(
            viol.select(
                F.lit(name).alias("table_name"),
                _key_text(list(spec.key)).alias("key_text"),
                F.col("rows").cast("long"),
                F.col("distinct_rows").cast("long"),
            )
        )
    return _union_all(frames)


def orphan_rows(spark: SparkSession, source) -> DataFrame:
    """For each of the sixteen references: child rows and distinct values naming no parent."""
    t = tables_of(spark, source)
    frames = []
    for ref in REFERENCES:
        counts = orphan_counts(t[ref.child_table], ref.child_column, t[ref.parent_table], ref.parent_column)
        frames.append(
            counts.select(
                F.lit(ref.child).alias("child"),
                F.lit(ref.parent).alias("parent"),
                F.col("orphan_rows").cast("long"),
                F.col("orphan_values").cast("long"),
            )
        )
    return _union_all(frames)


def row_rules(table: str) -> dict[str, Column]:
    """The declared row rules of a table, as predicates that must not be false."""
    if table == "vaccinebatch":
        return {"shelf_life": F.col("expirationdate") >= shift_months(F.col("dateproduced"), SHELF_LIFE_MONTHS)}
    if table == "transportationlog":
        return {"arrival_order": F.col("arrivaldate") >= F.col("departuredate")}
    if table == "patients":
        return {"gender": F.col("gender").isin(GENDER_CODES)}
    return {}


def rule_violations(spark: SparkSession, source) -> DataFrame:
    """Rows failing each declared row rule; a null comparison passes, as in a database check."""
    t = tables_of(spark, source)
    frames = []
    for name in TABLE_ORDER:
        rules = row_rules(name)
        if rules:
            counts = check_rules(t[name], rules)
            frames.append(counts.select(F.lit(name).alias("table_name"), "rule", "violating_rows"))
    return _union_all(frames)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RULE_VIOLATIONS_SQL = """
SELECT 'vaccinebatch' AS table_name, 'shelf_life' AS rule,
       CAST(count(*) FILTER (WHERE expirationdate < dateproduced + INTERVAL 6 MONTH) AS BIGINT) AS violating_rows
FROM vaccinebatch
UNION ALL
SELECT 'transportationlog', 'arrival_order', CAST(count(*) FILTER (WHERE arrivaldate < departuredate) AS BIGINT)
FROM transportationlog
UNION ALL
SELECT 'patients', 'gender', CAST(count(*) FILTER (WHERE gender NOT IN ('F', 'M')) AS BIGINT) FROM patients
"""


def _orphan_sql(ref) -> str:
    return (
        f"SELECT '{ref.child}' AS child, '{ref.parent}' AS parent, "
        f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.{ref.child_column}) AS BIGINT) AS orphan_values "
        f"FROM {ref.child_table} c WHERE c.{ref.child_column} IS NOT NULL AND c.{ref.child_column} NOT IN "
        f"(SELECT {ref.parent_column} FROM {ref.parent_table} WHERE {ref.parent_column} IS NOT NULL)"
    )


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(_orphan_sql(ref) for ref in REFERENCES)


def _missing_sql(table: str) -> str:
    spec = TABLES[table]
    parts = []
    for c in spec.column_names():
        if c in spec.flag_columns:
            cond = f"{c} IS NULL OR {c} NOT IN (0, 1)"
        elif c in spec.date_text_columns:
            cond = "reportdate IS NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_rows FROM repaired"
            )
            continue
        else:
            cond = f"{c} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


REQUIRED_VALUE_VIOLATIONS_SQL = f"WITH {REPAIRED_REPORTS_CTE}\n" + "\nUNION ALL\n".join(
    _missing_sql(name) for name in TABLE_ORDER
)


def _key_sql(table: str) -> str:
    spec = TABLES[table]
    cols = spec.column_names()
    src = table
    keyexpr = list(spec.key)
    if table == "diagnosis":
        src = "(SELECT patient, symptom, reportdate_raw AS reportdate, reportdate AS repaired FROM repaired)"
        keyexpr = ["patient", "symptom", "repaired"]
    key_text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keyexpr)
    any_null = " OR ".join(f"{k} IS NULL" for k in keyexpr)
    row = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, {key_text} AS key_text, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT ({row})) AS BIGINT) AS distinct_rows "
        f"FROM {src} GROUP BY {', '.join(keyexpr)} HAVING count(*) >= 2 OR bool_or({any_null})"
    )


KEY_VIOLATIONS_SQL = f"WITH {REPAIRED_REPORTS_CTE}\n" + "\nUNION ALL\n".join(_key_sql(name) for name in TABLE_ORDER)
