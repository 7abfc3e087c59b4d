"""Date and time expressions for mixed-format source text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date layouts met in user, product and store text, in the order tried.
# Month names are English and matched in any case.
MIXED_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "M/d/yyyy", "d MMMM yyyy")
# The same layouts with fixed-width fields, used where one format is
# inferred from the first value and then enforced.
STRICT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyy MMMM dd", "MMMM yyyy dd", "MM/dd/yyyy", "dd MMMM yyyy")

CLOCK_TIME = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
STRICT_CLOCK_TIME = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EXPIRY = r"\A([0-9]{2})/([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_dates(c, formats=MIXED_DATE_FORMATS) -> Column:
    """Parse each value with whichever of ``formats`` fits first; NULL if none does."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def matching_format_index(c, formats=STRICT_DATE_FORMATS) -> Column:
    """Index of the first format in ``formats`` that parses the value, else NULL."""
    c = _col(c)
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(formats))):
        idx = F.when(F.try_to_date(c, formats[i]).isNotNull(), F.lit(i)).otherwise(idx)
    return idx


def parse_with_format_index(c, idx: Column, formats=STRICT_DATE_FORMATS) -> Column:
    """Parse with the format at ``idx``; with a NULL index accept any format."""
    c = _col(c)
    chosen = F.lit(None).cast("date")
    for i, f in enumerate(formats):
        chosen = F.when(idx == i, F.try_to_date(c, f)).otherwise(chosen)
    return F.when(idx.isNull(), parse_mixed_dates(c, formats)).otherwise(chosen)


def parse_inferred_dates(df: DataFrame, col: str, order_by: list[str],
                         formats=STRICT_DATE_FORMATS) -> DataFrame:
    """Infer one date format from the first non-NULL value and enforce it.

    The first value in ``order_by`` order decides the format; values in any
    other format become NULL.  When the first value fits no format, every
    value may use any of them.  The first value is found with a global
    ``min_by`` aggregate (partial aggregation on every partition) and used
    as a scalar subquery, computed once and inlined.
    """
    order = F.struct(*[F.col(o) for o in order_by])
    first = (df.where(F.col(col).isNotNull())
             .agg(F.min_by(F.col(col), order).alias("_first_value"))
             .select(matching_format_index(F.col("_first_value"), formats).alias("_fmt")))
    return df.withColumn(col, parse_with_format_index(F.col(col), first.scalar(), formats))


def parse_expiry(c) -> Column:
    """'MM/YY' to the first day of that month; YY 69-99 are 19YY, 00-68 20YY."""
    c = _col(c)
    month = F.regexp_extract(c, EXPIRY, 1).try_cast("int")
    yy = F.regexp_extract(c, EXPIRY, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    valid = c.rlike(EXPIRY) & month.between(1, 12)
    return F.when(valid, F.try_to_date(F.format_string("%04d-%02d-01", year, month), "yyyy-MM-dd"))


def assemble_date(year, month, day) -> Column:
    """A date from integer parts; impossible dates (30 February) give NULL."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return F.when(_col(year).between(0, 9999) & _col(month).isNotNull() & _col(day).isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def assemble_timestamp(year, month, day, clock, clock_pattern: str = CLOCK_TIME) -> Column:
    """A zone-free timestamp from date parts and 'HH:mm:ss[.fraction]' text.

    Impossible dates or times give NULL rather than an error.
    """
    clock = _col(clock)
    text = F.concat(F.format_string("%04d-%02d-%02d ", _col(year), _col(month), _col(day)), clock)
    return F.when(clock.rlike(clock_pattern) & _col(year).between(0, 9999),
                  text.try_cast("timestamp_ntz"))


def time_between(start, end) -> Column:
    """The interval from ``start`` to ``end`` (day-time interval)."""
    return _col(end) - _col(start)


def ntz_as_utc_instant(c) -> Column:
    """A zone-free timestamp as the instant of that wall time in UTC, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(c)))


def utc_instant_as_ntz(c) -> Column:
    """The UTC wall time of an instant as a zone-free timestamp (inverse of ``ntz_as_utc_instant``)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 1e6


def completed_years(born, on) -> Column:
    """Whole years from ``born`` to ``on``; 29 February birthdays count on 1 March."""
    born, on = _col(born), _col(on)
    years = F.year(on) - F.year(born)
    reached = ((F.month(on) > F.month(born))
               | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) >= F.dayofmonth(born))))
    return F.when(reached, years).otherwise(years - 1)
