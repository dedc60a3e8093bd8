"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column, price: str | Column) -> Column:
    """Quantity x price, exact as a 4-place decimal.

    Summing decimals makes totals independent of partitioning and summation order.
    """
    return (col_(quantity).cast("decimal(20,0)") * col_(price).cast(MONEY)).cast(MONEY)


def money_to_double(c: str | Column, places: int | None = None) -> Column:
    """A decimal money value as double, optionally rounded half-up first."""
    c = col_(c)
    if places is not None:
        c = F.round(c, places)
    return c.cast("double")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col_(end)), F.to_date(col_(start)))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 1 day), on the exact microsecond difference."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def month_index(ts: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    d = F.to_date(col_(ts))
    return F.year(d) * 12 + F.month(d) - 1


def unit_hash(key: str | Column, salt: str) -> Column:
    """Portable uniform draw in (0, 1) from a key and a salt.

    u = (first 8 hex digits of md5("key:salt") + 0.5) / 2^32. The same value can be
    computed by any engine with md5, so splits and draws are reproducible and do not
    depend on partitioning or row order.
    """
    digest = F.md5(F.concat(col_(key).cast("string"), F.lit(f":{salt}")))
    top = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2 ** 32))


def hash_bits(key: str | Column, salt: str) -> Column:
    """A 64-bit deterministic hash of a key and a salt, for tie-free orderings."""
    return F.xxhash64(col_(key).cast("string"), F.lit(salt))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num), col_(den))


def lenient_number(text: str | Column) -> Column:
    """Trimmed text that forms a decimal number (sign, digits, fraction, exponent), else null."""
    t = F.trim(col_(text))
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))


def leading_number(text: str | Column) -> Column:
    """The longest leading decimal number after removing commas and spaces; 0 if none.

    Non-finite values also give 0.
    """
    t = F.regexp_replace(col_(text), r"[, ]", "")
    m = F.regexp_extract(t, r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)", 1)
    # an exponent marker without digits is not part of the number
    v = F.when(m == "", None).otherwise(m).try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(finite, v).otherwise(F.lit(0.0))


def log1p_pos(c: str | Column) -> Column:
    """ln(1 + max(x, 0))."""
    return F.log1p(F.greatest(col_(c).cast("double"), F.lit(0.0)))
