"""Column expressions used across the analyses (all native Spark)."""

from vaxtrail.functions.dates import (
    age_in_years,
    days_between,
    format_date,
    parse_date,
    repair_date,
    repair_date_rule,
    roll_invalid_date,
    serial_to_date,
    shift_months,
    week_start,
    weekday_name,
    ymd_date,
)
from vaxtrail.functions.labels import (
    age_group,
    bucketize,
    case_indicator,
    decimal_ratio,
    fill_null,
    flag_to_boolean,
    frequency_label,
    percent_label,
)
from vaxtrail.functions.stats import erfc, normal_two_sided_p

__all__ = [
    "age_group",
    "age_in_years",
    "bucketize",
    "case_indicator",
    "days_between",
    "decimal_ratio",
    "erfc",
    "fill_null",
    "flag_to_boolean",
    "format_date",
    "frequency_label",
    "normal_two_sided_p",
    "parse_date",
    "percent_label",
    "repair_date",
    "repair_date_rule",
    "roll_invalid_date",
    "serial_to_date",
    "shift_months",
    "week_start",
    "weekday_name",
    "ymd_date",
]
