"""Column profiles of a table: nulls, distinct values, range and the most common value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, NumericType, TimestampType


def _utc_text(micros: Column) -> Column:
    """An instant as text in UTC with six decimals, whatever the session's time zone."""
    seconds = (F.floor(micros / 1_000_000)).cast("decimal(18,6)")
    whole = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def _is_short_decimal(kind: DataType) -> bool:
    return isinstance(kind, DecimalType) and kind.precision <= 18


def _whole_number(value: Column, kind: DataType) -> Column | None:
    """A whole number for each value, in the order of the values; None for types that do not have one."""
    if isinstance(kind, IntegralType):
        return value.cast("long")
    if isinstance(kind, DateType):
        return F.unix_date(value).cast("long")
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)
    if _is_short_decimal(kind):
        return (value * F.lit(10 ** kind.scale)).cast("long")
    return None


def _text(value: Column, kind: DataType) -> Column:
    """The text of a counted value of a column of type ``kind``."""
    if isinstance(kind, DateType):
        return F.date_from_unix_date(value.cast("int")).cast("string")
    if isinstance(kind, TimestampType):
        return _utc_text(value)
    if _is_short_decimal(kind):
        return (value.cast("decimal(19,0)") / F.lit(10 ** kind.scale)).cast(kind).cast("string")
    if isinstance(kind, NumericType) and not isinstance(kind, IntegralType):
        return value["TEXT"]
    return value.cast("string")


def _profile(place: int, name: str, kind: DataType, is_whole: bool) -> Column:
    """The profile of one column, summed up from the counted values (PLACE, NUMBER, TEXT, N) of all columns."""
    n, here = F.col("N"), F.col("PLACE") == place
    value = F.col("NUMBER" if is_whole else "TEXT")
    known = here & value.isNotNull()
    if not is_whole and isinstance(kind, NumericType):
        value = F.struct(value.cast("decimal(38,6)").alias("ORDER"), "TEXT")
    top = F.min(F.when(known, F.struct((-n).alias("LESS"), value.alias("VALUE"))))
    return F.struct(
        F.lit(name).alias("COLUMN_NAME"), F.coalesce(F.sum(F.when(here, n)), F.lit(0)).alias("ROW_COUNT"),
        F.coalesce(F.sum(F.when(here & ~known, n)), F.lit(0)).alias("NULL_COUNT"), F.count_if(known).alias("DISTINCT_COUNT"),
        _text(F.min(F.when(known, value)), kind).alias("MIN_VALUE"), _text(F.max(F.when(known, value)), kind).alias("MAX_VALUE"),
        _text(top["VALUE"], kind).alias("TOP_VALUE"), F.coalesce(-top["LESS"], F.lit(0)).alias("TOP_COUNT"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: ROW_COUNT, NULL_COUNT, DISTINCT_COUNT, MIN_VALUE, MAX_VALUE, TOP_VALUE, TOP_COUNT.

    All columns are counted in one pass. Equal values are added up in each task
    before the shuffle, so a very common value is one row per task. Ties for
    the most common value go to the smallest.

    A task holds every distinct value it meets. So numbers, days and instants stay
    whole numbers until the result is written as text, and the counted values are summed
    up without a grouping by column, for which Spark would have to sort them all.
    """
    values, profiles = [], []
    for place, f in enumerate(df.schema.fields):
        value = F.col(f"`{f.name}`")
        number = _whole_number(value, f.dataType)
        is_whole = number is not None
        values.append(F.struct(F.lit(place).alias("PLACE"), (number if is_whole else F.lit(None).cast("long")).alias("NUMBER"),
                               (F.lit(None) if is_whole else value).cast("string").alias("TEXT")))
        profiles.append(_profile(place, f.name, f.dataType, is_whole))
    counted = df.select(F.inline(F.array(*values))).groupBy("PLACE", "NUMBER", "TEXT").agg(F.count(F.lit(1)).alias("N"))
    return counted.agg(F.array(*profiles).alias("PROFILES")).select(F.inline("PROFILES"))
