"""Column expressions shared by the subject areas.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment types of ad charges that are bonus or cashback money, not spend.
BONUS_PAYMENT_TYPES = ("Бонусы", "Кэшбэк")

# Settlement document types: a sale and a return.
DOC_SALE = "Продажа"
DOC_RETURN = "Возврат"

# Word stems that mark a deduction as a loan or credit repayment.
CREDIT_WORDS = ("заём", "займ", "кредит")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_code(vendor_code: Column | str) -> Column:
    """The seller's product code: the first case-sensitive ``wild<digits>`` in a vendor code, else NULL."""
    return F.regexp_substr(col_of(vendor_code), F.lit(r"wild\d+"))


def duration_minutes(duration: Column | str) -> Column:
    """``days*1440 + hours*60 + mins`` of a ``{days, hours, mins}`` struct; absent parts count 0."""
    d = col_of(duration)
    return (F.coalesce(d["days"].cast("bigint"), F.lit(0)) * 1440
            + F.coalesce(d["hours"].cast("bigint"), F.lit(0)) * 60
            + F.coalesce(d["mins"].cast("bigint"), F.lit(0)))


def month_label(date: Column | str) -> Column:
    """``MM-YYYY`` label of a date, as the funnel tables store it."""
    return F.date_format(col_of(date), "MM-yyyy")


def year_month(date: Column | str) -> Column:
    """``YYYY-MM`` label of a date, which sorts chronologically as text."""
    return F.date_format(col_of(date), "yyyy-MM")


def month_label_order(label: Column | str) -> Column:
    """A sortable ``yyyyMM`` integer for an ``MM-YYYY`` label, so months sort chronologically."""
    lab = col_of(label)
    return (F.substring(lab, 4, 4).cast("int") * 100 + F.substring(lab, 1, 2).cast("int"))


def account_key(account: Column | str) -> Column:
    """Account name compared case-insensitively: upper case, Cyrillic included."""
    return F.upper(col_of(account))


def is_credit_deduction(text: Column | str) -> Column:
    """True when a deduction reason mentions a loan or credit in any letter case."""
    t = col_of(text)
    cond = None
    for word in CREDIT_WORDS:
        c = t.ilike(f"%{word}%")
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


# pandas-compatible timestamp range; earlier sentinels such as 0001-01-01 are not real dates.
_MIN_TS = _dt.datetime(1677, 9, 22)
_MAX_TS = _dt.datetime(2262, 4, 11)


def wall_clock(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_local_time(text: Column | str) -> Column:
    """Lenient timestamp parse that keeps the wall-clock time and drops any zone offset.

    Blank, unparsable and out-of-range sentinel values become NULL.  The text
    is read straight into ``timestamp_ntz``, so the session time zone never
    shifts it.
    """
    t = F.trim(col_of(text))
    ts = F.regexp_replace(t, r"(Z|[+-]\d{2}:?\d{2})$", "").try_cast("timestamp_ntz")
    ok = (ts >= wall_clock(_MIN_TS)) & (ts < wall_clock(_MAX_TS))
    return F.when(ok, ts)


def parse_local_date(text: Column | str) -> Column:
    """The date part of :func:`parse_local_time`."""
    return F.to_date(parse_local_time(text))


def parse_decimal(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text read as a decimal with a point or comma separator; failure gives NULL."""
    t = F.regexp_replace(F.trim(col_of(text).cast("string")), ",", ".")
    return t.try_cast(f"decimal({precision},{scale})")


def parse_number(value: Column | str, is_text: bool = True) -> Column:
    """A value read as a double: text with a decimal comma is accepted, NaN and failures are NULL."""
    c = col_of(value)
    if is_text:
        d = F.regexp_replace(F.trim(c), ",", ".").try_cast("double")
    else:
        d = c.cast("double")
    return F.when(~F.isnan(d), d)


def parse_strict_int(text: Column | str) -> Column:
    """A strict integer: optional sign and digits only ('20' gives 20, '20.5' gives NULL)."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def round_half_up(value: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals does exactly that)."""
    return F.round(col_of(value), scale)


def to_money(value: Column | str, precision: int = 12) -> Column:
    """A JSON number (double) as money, ``decimal(precision, 2)``, rounding half away from zero;
    NaN and out-of-range values become NULL."""
    c = col_of(value)
    return F.when(~F.isnan(c.cast("double")), c.try_cast(f"decimal({precision},2)"))


def dec(value: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(value))


def settlement_week_start(as_of: _dt.date, weeks_back: int = 0) -> _dt.date:
    """Monday of a Monday-to-Sunday settlement week counted back from the latest Sunday.

    The latest Sunday is ``as_of`` itself on a Sunday.  Week 0 ends on that Sunday.
    """
    latest_sunday = as_of - _dt.timedelta(days=(as_of.weekday() + 1) % 7)
    return latest_sunday - _dt.timedelta(days=6 + 7 * weeks_back)


def month_periods(as_of: _dt.date, months: int = 13) -> list[tuple[_dt.date, _dt.date]]:
    """The monthly report periods: ``months`` calendar months ending with ``as_of``'s month,
    the open month cut at ``as_of - 1``."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(months):
        start = _dt.date(y, m, 1)
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        end = min(nxt - _dt.timedelta(days=1), as_of - _dt.timedelta(days=1))
        out.append((start, end))
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return list(reversed(out))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
