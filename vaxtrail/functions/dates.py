"""Date column expressions: report-date repair, ages, weekdays and weeks.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet day numbers count days from this date.
SPREADSHEET_EPOCH = "1899-12-30"

# A year of four digits, a month and a day of one or two digits, joined by hyphens.
YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Exactly five digits: a spreadsheet day number.
SERIAL_SHAPE = r"^[0-9]{5}\z"

# Names of the repair rules, in the order they are tried.
RULE_PARSED = "parsed"
RULE_SERIAL = "serial"
RULE_ROLLED = "rolled"
RULE_INVALID = "invalid"
RULE_MISSING = "missing"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd_parts(text: Column) -> tuple[Column, Column, Column]:
    # try_ forms: these parts are also computed for text of other shapes.
    parts = F.split(text, "-")
    return tuple(F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))


def _strict_ymd(text: Column) -> Column:
    """The real calendar date a ``YYYY-M-D`` text names, or null (strict: no lenient roll-over)."""
    return F.when(text.rlike(YMD_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def repair_date_rule(text) -> Column:
    """Name of the repair rule that applies to a raw date text.

    First match wins: ``parsed`` (a real year-month-day), ``serial`` (five
    digits), ``rolled`` (year-month-day shape but no such day), ``invalid``
    (anything else) and ``missing`` (null).
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(RULE_MISSING))
        .when(_strict_ymd(t).isNotNull(), F.lit(RULE_PARSED))
        .when(t.rlike(SERIAL_SHAPE), F.lit(RULE_SERIAL))
        .when(t.rlike(YMD_SHAPE), F.lit(RULE_ROLLED))
        .otherwise(F.lit(RULE_INVALID))
    )


def ymd_date(text) -> Column:
    """A ``YYYY-M-D`` text that names a real calendar day, as a date; else null."""
    return _strict_ymd(_col(text))


def roll_invalid_date(text) -> Column:
    """A ``YYYY-M-D`` text naming no real day, rolled forward; else null.

    Months below 12 give day 1 of the following month (month 0 gives
    January); month 12 or more gives 1 January of the following year.
    """
    t = _col(text)
    y, m, _ = _ymd_parts(t)
    # make_date only ever sees a month from 1 to 12 and day 1, so it cannot raise.
    rolled = F.when(m < 12, F.make_date(y, F.least(F.greatest(m, F.lit(0)) + 1, F.lit(12)), F.lit(1))).otherwise(
        F.make_date(y + 1, F.lit(1), F.lit(1))
    )
    return F.when(t.rlike(YMD_SHAPE) & _strict_ymd(t).isNull(), rolled)


def repair_date(text) -> Column:
    """Turn a raw report-date text into a date by the loader's repair rules.

    The first rule that applies wins:

    * a real ``YYYY-M-D`` date is parsed as is (strictly: no such day, no date);
    * five digits are a spreadsheet day number counted from 1899-12-30;
    * an impossible ``YYYY-M-D`` date rolls forward (``roll_invalid_date``);
    * anything else, and null, gives null.

    The expression is kept small (one strict parse, the split parts only for
    the roll-forward) so that it stays inside whole-stage code generation.
    """
    t = _col(text)
    y, m, _ = _ymd_parts(t)
    rolled = F.when(m < 12, F.make_date(y, F.least(F.greatest(m, F.lit(0)) + 1, F.lit(12)), F.lit(1))).otherwise(
        F.make_date(y + 1, F.lit(1), F.lit(1))
    )
    return F.coalesce(_strict_ymd(t), serial_to_date(t), F.when(t.rlike(YMD_SHAPE), rolled))


def parse_date(text) -> Column:
    """Parse year-month-day text with one- or two-digit month and day; null if not a date."""
    return F.try_to_date(_col(text), "yyyy-M-d")


def serial_to_date(text) -> Column:
    """Read five digits as days since 1899-12-30; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(SERIAL_SHAPE), F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), t.try_cast("int")))


def format_date(col) -> Column:
    """Date to ISO ``YYYY-MM-DD`` text."""
    return F.date_format(_col(col), "yyyy-MM-dd")


def shift_months(col, months: int) -> Column:
    """Add calendar months; a day past the new month's end falls back to its last day."""
    return F.add_months(_col(col), months)


def age_in_years(birth, as_of) -> Column:
    """Completed years of age at ``as_of``.

    The difference of years, less one while ``as_of``'s (month, day) is before
    the birthday's.  Someone born on 29 February turns a year older on 1 March
    in common years.
    """
    b = _col(birth)
    a = _col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def weekday_name(col) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    return F.date_format(_col(col), "EEEE")


def week_start(col) -> Column:
    """The Monday on or before a date."""
    c = _col(col)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))
