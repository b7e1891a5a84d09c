"""Column builders shared by the operators.

Every builder returns a ``Column`` made of built-in Spark expressions, so it runs
inside whole-stage code generation and never leaves the JVM. Time helpers are
written against epoch microseconds so their results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedreel.presets import LIST_SEP

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# A landed object is named raw/{kind}/{yyyyMMdd}_{HHmmss}_{page}.json.
NAME_PATTERN = r"^raw/([^/]+)/(\d{8}_\d{6})_(\d+)\.json\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_array(c: str | Column, sep: str = LIST_SEP) -> Column:
    """Render an array as text; NULL and [] both give ''."""
    return F.concat_ws(sep, col_of(c).cast(T.ArrayType(T.StringType())))


def add_prefix(c: str | Column, prefix: str) -> Column:
    """Prefix a path; NULL stays NULL and '' becomes the bare prefix."""
    return F.concat(F.lit(prefix), col_of(c))


def fill_null(c: str | Column, value: str) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def fill_blank(c: str | Column, value: str) -> Column:
    """Replace exactly '' by ``value``; NULL and white space are kept."""
    c = col_of(c)
    return F.when(c == "", F.lit(value)).otherwise(c)


WHITE_SPACE = " \t\n\r\f\u000b"


def reads_as_nan(c: str | Column) -> Column:
    """Text that, trimmed of white space, is the number NaN (any case, optional sign)."""
    return F.upper(F.btrim(col_of(c), F.lit(WHITE_SPACE))).isin("NAN", "+NAN", "-NAN")


def is_missing(c: str, dtype: T.DataType, tokens: tuple[str, ...] = ("None", "NULL")) -> Column:
    """True when a cell counts as missing, with the test chosen by the column type.

    Strings: NULL, '', containing one of ``tokens`` (case-sensitive substring) or
    reading as NaN once trimmed. Floating point: NULL or NaN. Anything else: NULL.
    """
    x = F.col(c)
    if isinstance(dtype, T.StringType):
        cond = x.isNull() | (x == "") | reads_as_nan(x)
        for tok in tokens:
            cond = cond | x.contains(tok)
        return cond
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def parse_date(c: str | Column) -> Column:
    """Strict yyyy-MM-dd calendar date, NULL when blank or invalid (never raises)."""
    return F.when(F.length(col_of(c)) == 10, F.try_to_date(col_of(c), "yyyy-MM-dd"))


def fetch_time(file_name: str | Column) -> Column:
    """Fetch time written in a landed file name, read as UTC; NULL if absent or unreal."""
    stamp = F.regexp_extract(col_of(file_name), r"(\d{8}_\d{6})_\d+\.json\z", 1)
    return F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")))


def name_kind(file_name: str | Column) -> Column:
    return F.regexp_extract(col_of(file_name), NAME_PATTERN, 1)


def name_page(file_name: str | Column) -> Column:
    """Number after the last '_' of the name, NULL when there is none."""
    digits = F.regexp_extract(col_of(file_name), r"_(\d+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def names_a_page(file_name: str | Column) -> Column:
    """Whether a name is that of a landed page: the pattern kept, a real fetch time, a page from 1 on."""
    page = F.coalesce(name_page(file_name) >= 1, F.lit(False))
    return F.coalesce(col_of(file_name).rlike(NAME_PATTERN) & fetch_time(file_name).isNotNull() & page, F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_floor(ts: str | Column, micros_step: int) -> Column:
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(micros_step)))
