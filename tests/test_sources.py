"""Sources and sinks: SQL over registered tables, and table writes."""

from __future__ import annotations

import datetime as dt
import tempfile

from vaxtrail.sources.sinks import append_table, read_current, recreate_table, write_version
from vaxtrail.sources.sql import sql_source


def test_sql_source_binds_parameters(spark, sf0001):
    df = sql_source(
        spark,
        "SELECT count(*) AS n FROM vaccinations WHERE vaccinationdate > :after",
        {"after": dt.date(2021, 5, 10)},
        source=sf0001,
    )
    assert df.first()["n"] > 0


def test_sinks_round_trip(spark):
    path = tempfile.mkdtemp(prefix="vaxtrail-sink-") + "/t"
    empty = recreate_table(spark, path + "_empty", "a int, b string")
    assert empty.count() == 0 and empty.columns == ["a", "b"]
    append_table(spark.createDataFrame([("x", 1)], "b string, a int"), path)
    append_table(spark.createDataFrame([(2, "y")], "a int, b string"), path)
    # The first append fixes the column order; later appends are matched by name.
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("x", 1), ("y", 2)]
    versioned = path + "_versions"
    recreate_table(spark, versioned, "a int, b string")
    out = write_version(spark.createDataFrame([(3, "z")], "a int, b string"), versioned)
    assert [tuple(r) for r in out.collect()] == [(3, "z")]
    assert [tuple(r) for r in read_current(spark, versioned).collect()] == [(3, "z")]


def test_cluster_settings_scale_with_input():
    from vaxtrail.session import cluster_settings

    small = cluster_settings(10 * 1024**2, cores=8)
    big = cluster_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.enabled"] == "true"
