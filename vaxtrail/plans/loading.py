"""Load the twelve raw programme tables into clean, typed, validated tables.

The loader reads every raw table with its declared schema, maps 1/0 flags
to booleans, repairs report dates, and rejects rows that are incomplete,
share a primary key, break a row rule or name a parent row that was not
loaded.  Tables are checked parents first.  Rejected rows go to a
quarantine table with their reasons.

Publishing is all-or-nothing: each run writes into a fresh run folder and
only after every table has been written adds a small marker naming that
run; the newest marker is the published run.  An interrupted run leaves an
unpublished folder behind and a rerun starts a new one, so rows are never
duplicated, and nothing that exists is ever deleted.
Children are validated against the parents as written, which also cuts
the lineage between tables.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.functions.dates import repair_date
from vaxtrail.functions.labels import flag_to_boolean
from vaxtrail.plans.quality import row_rules
from vaxtrail.schema import REFERENCES, TABLE_ORDER, TABLES
from vaxtrail.session import committed_folders, scratch_path
from vaxtrail.sources.tables import Tables, tables_of

# Tables whose rows are all loaded as they are; violations are only reported.
EXEMPT_TABLES = {"diagnosis"}
# Large event tables are written range-partitioned and sorted by their date,
# so each file covers a date range and Parquet min/max statistics let later
# date filters skip whole files and row groups.
CLUSTER_BY_DATE = {
    "vaccinepatients": "vaccinationdate",
    "vaccinations": "vaccinationdate",
    "transportationlog": "arrivaldate",
    "diagnosis": "reportdate",
}
# Tables whose largest parent is too large to send to every task.  Their rows are dealt by
# the reference to it, so that repeated rows and missing parents are found in one shuffle.
DEAL_BY = {"vaccinepatients": "patientssno"}


def _clustered(table: str, df: DataFrame) -> DataFrame:
    col = CLUSTER_BY_DATE.get(table)
    if col is None:
        return df
    # The hash splits a date that holds very many rows over several tasks.
    return df.repartitionByRange(F.col(col), F.xxhash64(*df.columns)).sortWithinPartitions(col)


MARKER = "_published"


def typed(table: str, df: DataFrame, *others: str) -> DataFrame:
    """Clean types: flags become booleans, raw report dates become dates; ``others`` stay as they are."""
    spec = TABLES[table]
    cols = []
    for c in spec.column_names():
        if c in spec.flag_columns:
            cols.append(flag_to_boolean(c).alias(c))
        elif c in spec.date_text_columns:
            cols.append(repair_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, *others)


def _reason(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def own_reasons(table: str, raw: DataFrame) -> DataFrame:
    """Typed rows with the reasons that lie in a row itself (``__own``) and its raw flags (``__flags``).

    Distinct raw rows stay distinct even when typing makes them equal, as two
    invalid flags that both become null; the raw flags tell them apart.
    """
    spec = TABLES[table]
    flags = F.array(*[F.col(c).cast("int") for c in spec.flag_columns]).cast("array<int>")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.column_names()])
    reasons = [_reason(any_null, "missing value")]
    for name, rule in row_rules(table).items():
        reasons.append(_reason(F.coalesce(~rule, F.lit(False)), f"rule {name}"))
    own = F.filter(F.array(*reasons), lambda x: x.isNotNull())
    kept = raw.select("*", flags.alias("__flags"))
    typed_rows = typed(table, kept, "__flags")
    return typed_rows.select("*", own.alias("__own"))


def check_table(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``own_reasons`` with all their ``__reasons`` (none when the row loads)."""
    spec = TABLES[table]
    cols = spec.column_names()
    dealt = DEAL_BY.get(table)
    if dealt:
        # Rows without the reference are dealt by all their values instead; no parent is looked up for them.
        spread = F.concat(F.lit("\0"), F.xxhash64(*cols).cast("string"))
        rows = rows.withColumn("__dealt", F.coalesce(dealt, spread)).repartition("__dealt")
    # The own reasons follow from the other columns.  As part of the key they
    # need no sort, and the key counts below read the same shuffle.
    rows = rows.distinct()
    reasons = []
    # Distinct rows whose key is the whole row cannot share a key.
    if set(spec.key) != set(cols):
        # Key uniqueness: a grouped count joined back (skew-safe partial aggregate).
        key_counts = rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__key_rows"))
        rows = rows.join(key_counts, [rows[k].eqNullSafe(key_counts[k]) for k in spec.key], "left").select(
            rows["*"], key_counts["__key_rows"]
        )
        reasons.append(_reason(F.col("__key_rows") > 1, "duplicate key"))
    for i, ref in enumerate(r for r in REFERENCES if r.child_table == table):
        parent = parents[ref.parent_table]
        flag = f"__ref{i}"
        keys = parent.select(F.col(ref.parent_column).alias(flag)).distinct().withColumn(f"{flag}_ok", F.lit(True))
        if ref.child_column == dealt:
            rows = rows.join(keys.hint("shuffle_hash"), rows["__dealt"] == keys[flag], "left").drop(flag)
        else:
            rows = rows.join(keys, rows[ref.child_column] == keys[flag], "left").drop(flag)
        orphan = F.col(ref.child_column).isNotNull() & F.col(f"{flag}_ok").isNull()
        reasons.append(_reason(orphan, f"orphan {ref.child} -> {ref.parent}"))
    related = F.filter(F.array(*reasons), lambda x: x.isNotNull()) if reasons else F.array().cast("array<string>")
    return rows.select(*cols, "__flags", "__own", F.concat("__own", related).alias("__reasons"))


def load_run(spark: SparkSession, source, root: str, previous: str | None = None, delivery: str = "") -> str:
    """Validate and publish the rows of ``source``, added to those of a ``previous`` run; return the run's folder.

    Of the previous run, the checked rows are read and not the raw tables: what
    lies in a row itself is not judged again, only its key and its references,
    as new rows can repeat a key or bring a missing parent.
    """
    t = tables_of(spark, source)
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    run_dir = os.path.join(root, "runs", run_id)
    quarantine_dir = os.path.join(run_dir, "_quarantine")
    loaded: dict[str, DataFrame] = {}
    for table in TABLE_ORDER:
        path = os.path.join(run_dir, table)
        if table in EXEMPT_TABLES:
            rows = typed(table, t[table])
            if previous:
                rows = rows.unionByName(spark.read.parquet(os.path.join(previous, table)))
            _clustered(table, rows).write.mode("errorifexists").parquet(path)
        else:
            rows = own_reasons(table, t[table])
            if previous:
                rows = rows.unionByName(spark.read.parquet(os.path.join(previous, "_checked", table)).drop("__reasons"))
            # The check (joins to parents and key counts) runs once; clean
            # rows and rejects are then split from its written result.
            checked_path = os.path.join(run_dir, "_checked", table)
            check_table(table, rows, loaded).write.mode("errorifexists").parquet(checked_path)
            checked = spark.read.parquet(checked_path)
            clean = checked.filter(F.size("__reasons") == 0).select(*TABLES[table].column_names())
            _clustered(table, clean).write.mode("errorifexists").parquet(path)
            rejected = checked.filter(F.size("__reasons") > 0).select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(*TABLES[table].column_names())).alias("row"),
                F.array_join("__reasons", "; ").alias("reasons"),
            )
            rejected.write.mode("append").parquet(quarantine_dir)
        loaded[table] = spark.read.parquet(path)
    # Publish: a run's marker is written only after all its tables; the newest
    # marker names the published run.  Markers are only ever added.
    marker = spark.range(1).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("published_at"), F.lit(delivery).alias("delivery")
    )
    marker.write.mode("errorifexists").json(os.path.join(root, MARKER, run_id))
    return run_dir


def load_vaccine_tables(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Validate and publish the twelve tables; one row per table: table_name, loaded, rejected.

    ``target`` (default ``vaccine_tables`` below the shared checkpoint folder)
    receives ``runs/<run id>/<table>`` for clean tables,
    ``runs/<run id>/_quarantine`` for rejected rows and their reasons, and
    a ``_published/<run id>`` marker once the run is complete.  Exact repeated rows
    collapse to one and count nowhere; diagnosis rows all load (repeats and
    nulls included) with 0 rejected.
    """
    return load_summary(spark, load_run(spark, source, target or scratch_path(spark, "vaccine_tables")))


def load_delivery(spark: SparkSession, source, target: str, delivery: str) -> str:
    """Add a named delivery of raw rows to what ``target`` publishes; return the folder of its run.

    Afterwards the published and the rejected rows are those of one load of
    everything delivered so far: a row is released once its parent arrives, and
    withdrawn when a later row repeats its key or its parent is withdrawn.
    All tables change together.  A delivery that was stopped is taken in again
    from the start; one that is complete is left as it is.
    """
    marked = committed_folders(spark, os.path.join(target, MARKER, "*"))
    runs = spark.read.json(marked).orderBy("run_id").collect() if marked else []
    for run in runs:
        if run["delivery"] == delivery:
            return os.path.join(target, "runs", run["run_id"])
    previous = os.path.join(target, "runs", runs[-1]["run_id"]) if runs else None
    return load_run(spark, source, target, previous, delivery)


def load_deliveries(spark: SparkSession, deliveries: list, target: str) -> DataFrame:
    """Take in deliveries one after the other; per delivery (from 1) and table: loaded, rejected."""
    states = [
        load_summary(spark, load_delivery(spark, source, target, str(number))).select(F.lit(number).alias("delivery"), "*")
        for number, source in enumerate(deliveries, 1)
    ]
    return reduce(DataFrame.unionByName, states)


def published_tables(spark: SparkSession, run_dir: str) -> Tables:
    """The clean tables of a run, for every analysis that takes a folder of raw tables.

    Analyses expect the raw layout, so flags are served as 1 and 0 and dates of
    reports as text.  No raw table can be reached through the result.
    """
    frames = {}
    for table in TABLE_ORDER:
        spec = TABLES[table]
        types = {c: "int" for c in spec.flag_columns} | {c: "string" for c in spec.date_text_columns}
        clean = spark.read.parquet(os.path.join(run_dir, table))
        frames[table] = clean.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in spec.column_names()])
    return Tables.from_frames(spark, frames)


def published_run(spark: SparkSession, target: str) -> str:
    """Folder of the currently published run below ``target``."""
    markers = spark.read.json(os.path.join(target, MARKER, "*"))
    run_id = markers.orderBy(F.desc("published_at"), F.desc("run_id")).first()["run_id"]
    return os.path.join(target, "runs", run_id)


def load_summary(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per table: rows written and distinct rows rejected in a run folder."""
    quarantine_dir = os.path.join(run_dir, "_quarantine")
    rejected = spark.read.parquet(quarantine_dir).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    frames = [
        spark.read.parquet(os.path.join(run_dir, table)).agg(F.count(F.lit(1)).alias("loaded")).select(
            F.lit(table).alias("table_name"), "loaded"
        )
        for table in TABLE_ORDER
    ]
    summary = reduce(lambda a, b: a.unionByName(b), frames)
    return summary.join(rejected, "table_name", "left").select(
        "table_name",
        F.col("loaded").cast("long"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _rule_sql(table: str) -> list[str]:
    """Row rules as DuckDB predicates that are true when a row fails."""
    if table == "vaccinebatch":
        return ["coalesce(expirationdate < dateproduced + INTERVAL 6 MONTH, false)"]
    if table == "transportationlog":
        return ["coalesce(arrivaldate < departuredate, false)"]
    if table == "patients":
        return ["coalesce(gender NOT IN ('F', 'M'), false)"]
    return []


def _load_ctes() -> list[str]:
    ctes = []
    for table in TABLE_ORDER:
        if table in EXEMPT_TABLES:
            continue
        spec = TABLES[table]
        cols = spec.column_names()
        typed_cols = ", ".join(
            f"CASE WHEN {c} = 1 THEN true WHEN {c} = 0 THEN false END AS {c}" if c in spec.flag_columns else c
            for c in cols
        )
        keys = ", ".join(spec.key)
        fails = [" OR ".join(f"{c} IS NULL" for c in cols), "key_rows > 1", *_rule_sql(table)]
        for ref in REFERENCES:
            if ref.child_table == table:
                fails.append(
                    f"({ref.child_column} IS NOT NULL AND {ref.child_column} NOT IN "
                    f"(SELECT {ref.parent_column} FROM {ref.parent_table}_ok WHERE {ref.parent_column} IS NOT NULL))"
                )
        ctes.append(
            f"{table}_j AS (SELECT *, count(*) OVER (PARTITION BY {keys}) AS key_rows "
            f"FROM (SELECT {typed_cols} FROM (SELECT DISTINCT * FROM {table})))"
        )
        ctes.append(f"{table}_ok AS (SELECT * FROM {table}_j WHERE NOT ({' OR '.join(f'({x})' for x in fails)}))")
    return ctes


def _load_counts() -> str:
    parts = []
    for table in TABLE_ORDER:
        if table in EXEMPT_TABLES:
            parts.append(
                f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS loaded, CAST(0 AS BIGINT) AS rejected FROM {table}"
            )
        else:
            parts.append(
                f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}_ok) AS BIGINT) AS loaded, "
                f"CAST((SELECT count(*) FROM {table}_j) - (SELECT count(*) FROM {table}_ok) AS BIGINT) AS rejected"
            )
    return "\nUNION ALL\n".join(parts)


LOAD_VACCINE_TABLES_SQL = "WITH " + ",\n".join(_load_ctes()) + "\n" + _load_counts()
