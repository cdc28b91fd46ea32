"""Built-in column expressions used throughout the library.

Everything here returns a ``Column`` so that it stays inside whole-stage codegen;
there are no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted shapes of feed time and date text; anything else is treated as missing.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session time zones in which parsing to an instant and back keeps every wall-clock value.
_FIXED_UTC_ZONES = {"UTC", "Z", "GMT", "Etc/UTC", "Etc/GMT", "+00:00", "UTC+0", "GMT+0"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _FIXED_UTC_ZONES


def parse_timestamp(c) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text into a zone-free timestamp.

    Text of any other shape, and impossible values such as Feb 30 or hour 24,
    become null. In a UTC session the strict formatter parses directly (the
    cast to zone-free time is exact there); in any other zone the value is
    built from its date and time parts, so daylight-saving gaps never shift
    the wall clock.
    """
    s = _col(c)
    if _session_is_utc():
        return F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(
        s.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(s, 1, 4).cast("int"),
            F.substring(s, 6, 2).cast("int"),
            F.substring(s, 9, 2).cast("int"),
            F.substring(s, 12, 2).cast("int"),
            F.substring(s, 15, 2).cast("int"),
            F.when(F.substring(s, 18, 2).cast("int") < 60,
                   F.substring(s, 18, 2).cast("decimal(16,6)")),
        ),
    )


def parse_date(c) -> Column:
    """Parse 'YYYY-MM-DD' text into a date; other text becomes null (the formatter is strict)."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), returned as a double."""
    return F.round(_col(c).cast("double"), places)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false. Returns a bigint."""
    return F.count(F.when(cond, F.lit(1)))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def safe_mean(c) -> Column:
    """Mean of the non-null values as a double (null when there are none)."""
    return F.avg(_col(c)).cast("double")


def as_double(c) -> Column:
    return _col(c).cast("double")


def values_digest(names: list[str]) -> Column:
    """A 128-bit digest of the values of some columns; nulls count as equal."""
    # Lengths before the values keep neighbouring columns apart.
    values = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in names]
    return F.unhex(F.substring(F.sha2(F.concat(*values, F.lit("")), 256), 1, 32))
