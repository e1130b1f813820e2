"""CSV and multi-line JSON files under declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text form of timestamps in JSON exports: microseconds and the UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null marker used when reading CSV, so that an unquoted empty field is null
# and a quoted empty field ("") is the empty string.
_NO_NULL_TEXT = "\u0000"


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _csv_line(fields: list[Column]) -> Column:
    """Fields joined by commas: quoted where they need it, nothing for null, "" for empty text."""
    special = r'[,"\r\n]|^\s|\s$|^$'
    return F.concat_ws(",", *[F.coalesce(F.when(f.rlike(special), _quoted(f)).otherwise(f), F.lit("")) for f in fields])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line in every file; fields holding a comma, quote, line break or
    leading or trailing space are quoted, quotes doubled, null written as an empty field
    and '' as a quoted empty one.

    ``path`` must not exist yet: an export never replaces earlier files.
    """
    header = _csv_line([F.lit(c) for c in df.columns])
    if df.isEmpty():
        df.sparkSession.range(1).select(header).write.text(path)
        return
    # The low 33 bits of this id number the rows of a partition, and each partition is one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = _csv_line([F.col(f"`{c}`").cast("string") for c in df.columns])
    df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line)).write.text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` under a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", _NO_NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON files that each hold one array of records over many lines.

    Such a file cannot be split, so parallelism comes from the number of
    files; omitted fields read as null. Files are found in all sub-folders.
    """
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files (one record per line; splittable) under a declared schema."""
    return (spark.read.schema(schema)
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .json(path))
