"""Physical plan checks: no Python in the hot path, no key-less joins, filters reach the scan."""

from __future__ import annotations

import pytest

from vaxtrail.plans import contacts, coverage, logistics, quality, safety

PLANNED = [
    safety.symptom_frequency,
    safety.symptom_frequency_site_mode,
    safety.symptom_onset_days,
    coverage.coverage_by_age,
    coverage.cumulative_vaccinations,
    coverage.two_dose_patients,
    logistics.batch_locations,
    logistics.staff_on_duty,
    logistics.product_mix_by_station,
    contacts.patient_contacts,
    quality.key_violations,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_no_python_and_no_cartesian(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_pair_tests_join_only_aggregated_groups(spark, sf0001):
    # Pairs are formed from one aggregated row per product, never from raw rows.
    plan = _plan(safety.symptom_rate_tests(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "CartesianProduct" in line or "NestedLoopJoin" in line:
            assert "group_a" in line and "group_b" in line


def test_date_filters_reach_the_parquet_scan(spark, sf0001):
    plan = _plan(contacts.patient_contacts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(vaccinationdate), GreaterThanOrEqual(vaccinationdate" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(logistics.stock_by_station(spark, sf0001))
    assert "ReadSchema: struct<numvaccines:int,location:string>" in plan


def test_dose_report_pairs_are_formed_from_aggregated_rows(spark, sf0001):
    # Both inputs of the date-conditioned pair join are grouped counts, not raw records.
    plan = safety.symptom_frequency(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join Inner" in line and "reportdate" in line)
    below = "\n".join(lines[join + 1 :])
    assert "Aggregate [patientssno" in below and "Aggregate [patient" in below


def test_cluster_session_without_checkpoint_dir_is_refused():
    from types import SimpleNamespace

    from vaxtrail.session import checkpoint_root

    fake = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", applicationId="app-1", getCheckpointDir=lambda: None),
        conf=SimpleNamespace(get=lambda key, default=None: default),
    )
    with pytest.raises(RuntimeError):
        checkpoint_root(fake)


def test_statistics_cube_shuffles_no_row_for_every_grouping(spark, sf0001):
    from vaxtrail.plans.coverage import dose_statistics_cube

    plan = dose_statistics_cube(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


DOSE_SCAN = "ReadSchema: struct<vaccinationdate:date,location:string,patientssno"


def _final_plan(df) -> str:
    """The plan that ran, in which a shuffle that is read twice stands once."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_dose_facts_shuffle_doses_once(spark, sf0001):
    from vaxtrail.plans.facts import dose_facts

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(dose_facts(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the doses, one for the sessions.
    assert plan.count("Exchange hashpartitioning(vaccinationdate") == 2


def test_batch_signals_read_doses_once(spark, sf0001):
    from vaxtrail.plans.reporting import batch_reaction_signals

    assert _final_plan(batch_reaction_signals(spark, sf0001)).count(DOSE_SCAN) == 1


def test_frequency_by_age_band_reads_doses_once(spark, sf0001):
    assert _final_plan(safety.symptom_frequency_by_age_band(spark, sf0001)).count(DOSE_SCAN) == 1


def test_site_mode_reads_doses_once(spark, sf0001):
    assert _final_plan(safety.symptom_frequency_site_mode(spark, sf0001)).count(DOSE_SCAN) == 1


def test_running_totals_find_distinct_doses_once(spark, sf0001):
    plan = logistics.station_daily_running_totals(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan


def test_only_doses_of_critical_patients_look_for_a_session(spark, sf0001):
    plan = safety.critical_patient_doses(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (patientssno" in plan[plan.index("Aggregate [vaccinationdate") :]


def test_loading_finds_repeated_rows_without_a_sort(spark, sf0001):
    from vaxtrail.plans.loading import check_table, own_reasons
    from vaxtrail.sources.tables import Tables

    t = Tables(spark, sf0001)
    plan = _plan(check_table("patients", own_reasons("patients", t.patients), {}))
    assert "SortAggregate" not in plan


def test_report_examples_read_doses_once(spark, sf0001):
    from vaxtrail.plans.models import report_examples
    from vaxtrail.sources.tables import Tables

    assert _plan(report_examples(Tables(spark, sf0001))).count(DOSE_SCAN) == 1


def test_dose_histories_read_patients_once(spark, sf0001):
    assert _plan(coverage.two_dose_patients(spark, sf0001)).count("ReadSchema: struct<ssno:string>") == 1
