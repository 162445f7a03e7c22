"""Column -> Column cleaning functions.

All of them are built from Spark's own expressions, so they stay inside whole-stage
codegen and cost nothing extra at scale: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a spreadsheet export uses for "no value"; a cell equal to one of these is
# treated as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "N/A", "NULL", "nan", "#N/A", "NA", "NaN", "None", "n/a", "null", "<NA>", "#NA",
    "#N/A N/A",
)

# Accepted date layouts, tried in this order.
#   yyyyMMdd, optionally followed by ".0" (a number exported as text)
#   yyyy-MM-dd, optionally followed by " HH:mm:ss" (the time is dropped)
#   M/d/yyyy
_COMPACT_DATE = r"^[0-9]{8}(\.0)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_missing_text(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """A text cell equal to a missing token becomes null; other text is kept exactly."""
    c = _as_column(col)
    return F.when(~c.isin(*tokens), c)


def null_nan(col: Column | str) -> Column:
    """NaN (an error cell in a workbook) becomes null, so it groups and joins like null."""
    c = _as_column(col)
    return F.when(~F.isnan(c), c)


def null_sentinel(col: Column | str, values: Sequence[int], data_type: T.DataType) -> Column:
    """Replace sentinel values (such as 88881231 for "no expiry") by null.

    Numeric columns compare numerically; text columns match the integer's text and
    its ``.0`` float rendering, since both appear in spreadsheet exports.
    """
    c = _as_column(col)
    if isinstance(data_type, T.StringType):
        texts = [str(v) for v in values] + [f"{v}.0" for v in values]
        return F.when(~c.isin(*texts) | c.isNull(), c)
    return F.when(~c.isin(*values) | c.isNull(), c)


def parse_date(col: Column | str, data_type: T.DataType = T.StringType()) -> Column:
    """Lenient date parsing; anything that is not a real calendar date gives null.

    Text may be ``yyyyMMdd`` (optionally ``.0``), ``yyyy-MM-dd`` (optionally with a
    ``HH:mm:ss`` time, which is dropped) or ``M/d/yyyy``. Numbers are read as
    ``yyyyMMdd``; dates and timestamps are truncated to the day. Only ``try_``
    parsers are used, so a bad cell never fails the job under ANSI mode.
    """
    c = _as_column(col)
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("date")
    if isinstance(data_type, T.NumericType):
        whole = F.when(c == F.floor(c), c.cast("long"))
        text = F.format_string("%08d", whole)
        return F.when(whole.between(0, 99999999), F.try_to_date(text, "yyyyMMdd"))
    t = c.cast("string") if not isinstance(data_type, T.StringType) else c
    return (
        F.when(t.rlike(_COMPACT_DATE), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))
        .when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(_ISO_TIMESTAMP),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"),
        )
        .when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy"))
    )


def format_date(col: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd`` text; null stays null and no time appears."""
    return F.date_format(_as_column(col), "yyyy-MM-dd")


def cast_nullable_int(col: Column | str, name: str = "value",
                      data_type: T.DataType | None = None) -> Column:
    """Lossless cast to a nullable 64-bit integer.

    Null and NaN give null and ``2015.0`` gives 2015, but a fractional value fails
    the whole job: a silent truncation would corrupt keys downstream. Text is read
    as a number first (``'2015.0'`` is 2015; ``'abc'`` fails under ANSI mode).
    """
    c = _as_column(col)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(data_type, T.StringType):
        # Decimal keeps all digits of a 64-bit integer, which a double would round.
        number = F.when(F.lower(F.trim(c)) != "nan", c).cast("decimal(38,18)")
        return F.when(number != F.floor(number), F.raise_error(F.concat(
            F.lit(f"{name}: fractional value "), c))).otherwise(number.cast("long"))
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("long"))
        .when(c != F.floor(c), F.raise_error(F.concat(F.lit(f"{name}: fractional value "), c.cast("string"))))
        .otherwise(c.cast("long"))
    )


def date_parts(col: Column | str) -> tuple[Column, Column]:
    """Calendar year and month (1-12) of a date, as bigint; null in, null out."""
    c = _as_column(col)
    return F.year(c).cast("long"), F.month(c).cast("long")
