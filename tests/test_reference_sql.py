"""Every analysis with reference SQL matches DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from vaxtrail.plans import approx, contacts, coverage, facts, histories, loading, logistics, quality, repair, reporting, safety, stock
from vaxtrail.streaming import doses as dose_streams
from vaxtrail.streaming import reports as report_streams

CASES = [
    (facts.dose_facts, facts.DOSE_FACTS_SQL),
    (facts.repair_report_dates, facts.REPAIR_REPORT_DATES_SQL),
    (safety.symptom_frequency, safety.SYMPTOM_FREQUENCY_SQL),
    (safety.symptom_frequency_site_mode, safety.SYMPTOM_FREQUENCY_SITE_MODE_SQL),
    (safety.symptom_frequency_by_age_band, safety.SYMPTOM_FREQUENCY_BY_AGE_BAND_SQL),
    (safety.critical_patients, safety.CRITICAL_PATIENTS_SQL),
    (safety.critical_patient_doses, safety.CRITICAL_PATIENT_DOSES_SQL),
    (safety.patient_symptoms, safety.PATIENT_SYMPTOMS_SQL),
    (safety.top_symptoms_by_gender, safety.TOP_SYMPTOMS_BY_GENDER_SQL),
    (safety.symptom_report_counts, safety.SYMPTOM_REPORT_COUNTS_SQL),
    (safety.symptom_onset_days, safety.SYMPTOM_ONSET_DAYS_SQL),
    (safety.single_dose_symptom_counts, safety.SINGLE_DOSE_SYMPTOM_COUNTS_SQL),
    (safety.single_dose_cohort_sizes, safety.SINGLE_DOSE_COHORT_SIZES_SQL),
    (safety.symptom_count_histogram, safety.SYMPTOM_COUNT_HISTOGRAM_SQL),
    (safety.symptom_rate_tests, safety.SYMPTOM_RATE_TESTS_SQL),
    (coverage.course_completion, coverage.COURSE_COMPLETION_SQL),
    (coverage.patient_dose_history, coverage.PATIENT_DOSE_HISTORY_SQL),
    (coverage.two_dose_patients, coverage.TWO_DOSE_PATIENTS_SQL),
    (coverage.dose_interval_summary, coverage.DOSE_INTERVAL_SUMMARY_SQL),
    (coverage.row_ordinal_index, coverage.ROW_ORDINAL_INDEX_SQL),
    (coverage.patient_age_groups, coverage.PATIENT_AGE_GROUPS_SQL),
    (coverage.patient_dose_counts, coverage.PATIENT_DOSE_COUNTS_SQL),
    (coverage.coverage_by_age, coverage.COVERAGE_BY_AGE_SQL),
    (coverage.coverage_of_population, coverage.COVERAGE_OF_POPULATION_SQL),
    (coverage.coverage_by_gender_age, coverage.COVERAGE_BY_GENDER_AGE_SQL),
    (coverage.cumulative_vaccinations, coverage.CUMULATIVE_VACCINATIONS_SQL),
    (logistics.staff_on_duty, logistics.STAFF_ON_DUTY_SQL),
    (logistics.staff_available, logistics.STAFF_AVAILABLE_SQL),
    (logistics.duty_roster_by_date, logistics.DUTY_ROSTER_BY_DATE_SQL),
    (logistics.staff_exposure_by_day, logistics.STAFF_EXPOSURE_BY_DAY_SQL),
    (logistics.staff_shift_matrix, logistics.STAFF_SHIFT_MATRIX_SQL),
    (logistics.unvaccinated_staff_by_station, logistics.UNVACCINATED_STAFF_BY_STATION_SQL),
    (logistics.batch_locations, logistics.BATCH_LOCATIONS_SQL),
    (logistics.misplaced_batches, logistics.MISPLACED_BATCHES_SQL),
    (logistics.transit_days_by_route, logistics.TRANSIT_DAYS_BY_ROUTE_SQL),
    (logistics.batch_movement_summary, logistics.BATCH_MOVEMENT_SUMMARY_SQL),
    (logistics.cold_chain_risk, logistics.COLD_CHAIN_RISK_SQL),
    (logistics.stock_by_station, logistics.STOCK_BY_STATION_SQL),
    (logistics.stock_by_station_type, logistics.STOCK_BY_STATION_TYPE_SQL),
    (logistics.unexpired_stock_by_station, logistics.UNEXPIRED_STOCK_BY_STATION_SQL),
    (logistics.site_weekly_utilisation, logistics.SITE_WEEKLY_UTILISATION_SQL),
    (logistics.session_batch_usage, logistics.SESSION_BATCH_USAGE_SQL),
    (logistics.reserve_estimate, logistics.RESERVE_ESTIMATE_SQL),
    (logistics.sessions_without_attendees, logistics.SESSIONS_WITHOUT_ATTENDEES_SQL),
    (logistics.doses_without_session, logistics.DOSES_WITHOUT_SESSION_SQL),
    (logistics.expired_batch_doses, logistics.EXPIRED_BATCH_DOSES_SQL),
    (logistics.product_mix_by_station, logistics.PRODUCT_MIX_BY_STATION_SQL),
    (logistics.station_daily_running_totals, logistics.STATION_DAILY_RUNNING_TOTALS_SQL),
    (logistics.top_stations_by_doses, logistics.TOP_STATIONS_BY_DOSES_SQL),
    (logistics.session_staffing, logistics.SESSION_STAFFING_SQL),
    (logistics.batch_remaining_doses, logistics.BATCH_REMAINING_DOSES_SQL),
    (logistics.expired_unused_doses, logistics.EXPIRED_UNUSED_DOSES_SQL),
    (coverage.second_dose_follow_up, coverage.SECOND_DOSE_FOLLOW_UP_SQL),
    (coverage.booster_due, coverage.BOOSTER_DUE_SQL),
    (contacts.patient_contacts, contacts.PATIENT_CONTACTS_SQL),
    (contacts.staff_contacts, contacts.STAFF_CONTACTS_SQL),
    (contacts.contact_counts_by_worker, contacts.CONTACT_COUNTS_BY_WORKER_SQL),
    (contacts.contact_exposure_closure, contacts.CONTACT_EXPOSURE_CLOSURE_SQL),
    (contacts.staff_contact_components, contacts.STAFF_CONTACT_COMPONENTS_SQL),
    (coverage.coverage_by_age_text, coverage.COVERAGE_BY_AGE_TEXT_SQL),
    (safety.symptom_frequency_matrix, safety.SYMPTOM_FREQUENCY_MATRIX_SQL),
    (quality.orphan_rows, quality.ORPHAN_ROWS_SQL),
    (quality.rule_violations, quality.RULE_VIOLATIONS_SQL),
    (loading.load_vaccine_tables, loading.LOAD_VACCINE_TABLES_SQL),
    (approx.approx_top_symptoms, approx.APPROX_TOP_SYMPTOMS_SQL),
    (quality.required_value_violations, quality.REQUIRED_VALUE_VIOLATIONS_SQL),
    (quality.key_violations, quality.KEY_VIOLATIONS_SQL),
    (reporting.symptom_signals, reporting.SYMPTOM_SIGNALS_SQL),
    (reporting.reporting_delay, reporting.REPORTING_DELAY_SQL),
    (reporting.report_nowcast, reporting.REPORT_NOWCAST_SQL),
    (repair.repair_references, repair.REPAIR_REFERENCES_SQL),
    (histories.vaccination_certificates, histories.VACCINATION_CERTIFICATES_SQL),
    (histories.risk_window_rates, histories.RISK_WINDOW_RATES_SQL),
    (histories.spoiled_batch_recall, histories.SPOILED_BATCH_RECALL_SQL),
    (histories.session_batch_whereabouts, histories.SESSION_BATCH_WHEREABOUTS_SQL),
    (coverage.dose_statistics_cube, coverage.DOSE_STATISTICS_CUBE_SQL),
    (contacts.exposure_chains, contacts.EXPOSURE_CHAINS_SQL),
    (stock.daily_stock_on_hand, stock.DAILY_STOCK_ON_HAND_SQL),
    (dose_streams.stream_dose_dedup, dose_streams.STREAM_DOSE_DEDUP_SQL),
    (dose_streams.stream_daily_dose_counts, dose_streams.STREAM_DAILY_DOSE_COUNTS_SQL),
    (dose_streams.stream_session_overuse, dose_streams.STREAM_SESSION_OVERUSE_SQL),
    (report_streams.stream_weekly_symptom_reports, report_streams.STREAM_WEEKLY_SYMPTOM_REPORTS_SQL),
    (report_streams.stream_critical_alerts, report_streams.STREAM_CRITICAL_ALERTS_SQL),
]

# sf0.01 is the main check; "odd" holds nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    assert_same(query(spark, path), path, sql)


@pytest.mark.parametrize(
    "query,order",
    [
        (safety.symptom_frequency, lambda r: (r["id"], -r["count"])),
        (safety.symptom_report_counts, lambda r: (-r["reports"], r["symptom"])),
        (safety.single_dose_cohort_sizes, lambda r: (-r["count"], r["vaccinetype1"])),
    ],
    ids=["symptom_frequency", "symptom_report_counts", "single_dose_cohort_sizes"],
)
def test_result_order(spark, sf001, query, order):
    rows = query(spark, sf001).collect()
    keys = [order(r) for r in rows]
    assert keys == sorted(keys)
