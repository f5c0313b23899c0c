"""Scalar column functions.

Every function takes and returns :class:`pyspark.sql.Column` objects made of
Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
MS_PER_DAY = SECONDS_PER_DAY * 1000
MS_PER_WEEK = SECONDS_PER_WEEK * 1000

# Tier classes: MINIAOD and MINIAODSIM are class 0, NANOAOD 1, AOD 2, any
# other tier name 3. Names match exactly, so NANOAODSIM and AODSIM are 3.
MINI_TIER_NAMES = ("MINIAOD", "MINIAODSIM")
NANO_TIER_NAME = "NANOAOD"
AOD_TIER_NAME = "AOD"

# Labels of the tier classes 0 to 3, and of all tiers together.
TIER_LABELS = ("MINI", "NANO", "ADO", "REST")
ALL_TIERS = "ALL"

# Byte units of the readable reports, powers of 1000 from 1000^0 to 1000^5.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start_from_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to the start of the UTC day, in epoch seconds."""
    ms = _col(ms)
    return F.floor(ms / F.lit(MS_PER_DAY)).cast("long") * F.lit(SECONDS_PER_DAY)


def week_start_from_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to the start of the epoch week (a Thursday), in seconds."""
    ms = _col(ms)
    return F.floor(ms / F.lit(MS_PER_WEEK)).cast("long") * F.lit(SECONDS_PER_WEEK)


def day_start_from_seconds(ts: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to the start of the UTC day."""
    ts = _col(ts)
    return F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("long") * F.lit(SECONDS_PER_DAY)


def week_start_from_seconds(ts: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to the start of the epoch week."""
    ts = _col(ts)
    return F.floor(ts / F.lit(SECONDS_PER_WEEK)).cast("long") * F.lit(SECONDS_PER_WEEK)


def week_of_day(day_ts: Column | str) -> Column:
    """The epoch week holding a UTC day start; weeks are whole days long."""
    day_ts = _col(day_ts)
    return F.floor(day_ts / F.lit(SECONDS_PER_WEEK)).cast("long") * F.lit(SECONDS_PER_WEEK)


def reads_as_number(text: Column | str) -> Column:
    """The text read as a double after trimming spaces, NULL when it is not a plain decimal number."""
    # The cast alone would also take type suffixes (5d) and the names of special values.
    number = F.regexp_extract(F.trim(_col(text)), r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z", 0)
    return number.try_cast("double")


def tier_class(tier_name: Column | str) -> Column:
    """Tier name to its class: 0 MINI, 1 NANO, 2 ADO (AOD), 3 everything else."""
    name = _col(tier_name)
    return (
        F.when(name.isin(*MINI_TIER_NAMES), F.lit(0))
        .when(name == F.lit(NANO_TIER_NAME), F.lit(1))
        .when(name == F.lit(AOD_TIER_NAME), F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def tier_label(klass: Column | str) -> Column:
    """Tier class 0-3 to its label."""
    k = _col(klass)
    expr = F.when(k == 0, F.lit(TIER_LABELS[0]))
    for index, label in enumerate(TIER_LABELS[1:], start=1):
        expr = expr.when(k == index, F.lit(label))
    return expr


def date_text(epoch_seconds: Column | str) -> Column:
    """Epoch seconds to the UTC date as 'YYYY-MM-DD' (independent of the session zone)."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def text_to_epoch_ms(text: Column | str, pattern: str = "MMM d HH:mm:ss z yyyy") -> Column:
    """Human-readable time such as 'Aug 4 23:59:59 UTC 2019' to epoch milliseconds."""
    return F.unix_millis(F.to_timestamp(_col(text), pattern))


def failure_flag(exit_code: Column | str) -> Column:
    """1 unless the exit code is exactly 0; a missing code counts as a failure."""
    code = _col(exit_code)
    return F.when(code == F.lit(0.0), F.lit(0)).otherwise(F.lit(1)).cast("long")


def to_petabytes(byte_count: Column | str) -> Column:
    """Bytes to petabytes (10^15 bytes) as a double."""
    return _col(byte_count).cast("double") / F.lit(1e15)


def format_bytes(byte_count: Column | str) -> Column:
    """Readable base-1000 size with two decimals, such as '2.50 PB'.

    The unit is the largest of B..PB whose size is below the value, or B for
    values up to 1000. Rounding is half up and done in exact decimal
    arithmetic, so large totals keep every digit.
    """
    b = _col(byte_count).cast("decimal(38,0)")
    unit_index = F.lit(0)
    for k in range(1, len(BYTE_UNITS)):
        unit_index = F.when(b > F.lit(1000**k).cast("decimal(38,0)"), F.lit(k)).otherwise(unit_index)
    divisor = F.pow(F.lit(1000), unit_index).cast("decimal(38,0)")
    # Half-up rounding of b * 100 / divisor, in integers.
    hundredths = F.floor((b * F.lit(200) + divisor) / (divisor * F.lit(2))).cast("decimal(38,0)")
    whole = F.floor(hundredths / F.lit(100)).cast("decimal(38,0)")
    frac = (hundredths - whole * F.lit(100)).cast("int")
    units = F.array(*[F.lit(u) for u in BYTE_UNITS])
    text = F.concat(
        whole.cast("string"),
        F.lit("."),
        F.lpad(frac.cast("string"), 2, "0"),
        F.lit(" "),
        F.element_at(units, unit_index + F.lit(1)),
    )
    return F.when(b.isNull(), F.lit(None).cast("string")).otherwise(text)


def size_class(byte_count: Column | str) -> Column:
    """The byte unit a size is written in by :func:`format_bytes` ('B' .. 'PB'), or 'none' when missing."""
    b = _col(byte_count).cast("decimal(38,0)")
    unit_index = F.lit(0)
    for k in range(1, len(BYTE_UNITS)):
        unit_index = F.when(b > F.lit(1000**k).cast("decimal(38,0)"), F.lit(k)).otherwise(unit_index)
    units = F.array(*[F.lit(u) for u in BYTE_UNITS])
    return F.when(b.isNull(), F.lit("none")).otherwise(F.element_at(units, unit_index + F.lit(1)))
