"""Customer field edits: matching, validation, winner selection and application.

Edits are keyed by the SSN a customer row had before any edit. Per SSN and
column the accepted edit with the highest SEQ wins (``max_by``, a partial
aggregate, so a person with very many edits never gathers them in one task).
Winning values per person form a map of at most one entry per customer
column, which is joined to the customer rows and applied column by column;
``map_contains_key`` lets an edit set a column to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..schemas import CUSTOMERS

COLUMN_TYPES = {f.name: f.dataType for f in CUSTOMERS.fields}


def matched_column(field: Column) -> Column:
    """The customer column an edit's FIELD names (spaces trimmed, any case), else null."""
    key = F.lower(F.trim(field))
    pairs = []
    for name in COLUMN_TYPES:
        pairs += [F.lit(name.lower()), F.lit(name)]
    return F.element_at(F.create_map(*pairs), key)


def _whole_number(value: Column) -> Column:
    t = F.trim(value)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(LongType()))


def converts(column: Column, value: Column) -> Column:
    """Whether NEW_VALUE converts to the column's type (null always converts)."""
    long_columns = [n for n, t in COLUMN_TYPES.items() if isinstance(t, LongType)]
    needs_long = column.isin(long_columns)
    return value.isNull() | ~needs_long | _whole_number(value).isNotNull()


def audit_edits(edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Every edit with COLUMN_NAME and OUTCOME.

    OUTCOME is the first that applies: unknown_field, bad_value, unknown_ssn,
    superseded (a valid edit with the same SSN and column has a higher SEQ),
    applied.
    """
    e = edits.withColumn("COLUMN_NAME", matched_column(F.col("FIELD")))
    e = e.withColumn("VALID", F.col("COLUMN_NAME").isNotNull()
                     & converts(F.col("COLUMN_NAME"), F.col("NEW_VALUE")))
    known = customers.select(F.col("SSN").alias("KNOWN_SSN")).distinct()
    latest = (e.where("VALID").groupBy("SSN", "COLUMN_NAME")
              .agg(F.max("SEQ").alias("TOP_SEQ")))
    joined = (e.join(known, e.SSN == known.KNOWN_SSN, "left")
              .join(latest, ["SSN", "COLUMN_NAME"], "left"))
    outcome = (F.when(F.col("COLUMN_NAME").isNull(), "unknown_field")
               .when(~F.col("VALID"), "bad_value")
               .when(F.col("KNOWN_SSN").isNull(), "unknown_ssn")
               .when(F.col("SEQ") < F.col("TOP_SEQ"), "superseded")
               .otherwise("applied"))
    return joined.select("SSN", "SEQ", "FIELD", "NEW_VALUE", "COLUMN_NAME",
                         outcome.alias("OUTCOME"))


def valid_edits(edits: DataFrame) -> DataFrame:
    """Edits whose field names a customer column and whose value converts, with COLUMN_NAME."""
    e = edits.withColumn("COLUMN_NAME", matched_column(F.col("FIELD")))
    return e.where(F.col("COLUMN_NAME").isNotNull()
                   & converts(F.col("COLUMN_NAME"), F.col("NEW_VALUE")))


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Edits rejected before application, with REASON unknown_field or bad_value."""
    e = edits.withColumn("COLUMN_NAME", matched_column(F.col("FIELD")))
    reason = (F.when(F.col("COLUMN_NAME").isNull(), "unknown_field")
              .when(~converts(F.col("COLUMN_NAME"), F.col("NEW_VALUE")), "bad_value"))
    return e.withColumn("REASON", reason).where(F.col("REASON").isNotNull()).drop("COLUMN_NAME")


def latest_per_column(valid: DataFrame) -> DataFrame:
    """Per SSN and column: the SEQ and NEW_VALUE of the highest-SEQ valid edit."""
    best = F.max_by(F.struct("SEQ", "NEW_VALUE"), F.col("SEQ")).alias("W")
    return (valid.groupBy("SSN", "COLUMN_NAME").agg(best)
            .select("SSN", "COLUMN_NAME", F.col("W.SEQ").alias("SEQ"),
                    F.col("W.NEW_VALUE").alias("NEW_VALUE")))


def apply_winners(customers: DataFrame, winners: DataFrame, key: str = "SSN") -> DataFrame:
    """Apply per-(key, column) winning values to the customer rows of that key; a key that is no customer column stays, too."""
    per_key = winners.groupBy(F.col(key).alias("EDIT_KEY")).agg(
        F.map_from_entries(F.collect_list(F.struct("COLUMN_NAME", "NEW_VALUE"))).alias("EDITS"))
    joined = customers.join(per_key, customers[key] == per_key.EDIT_KEY, "left")
    out = [] if key in COLUMN_TYPES else [F.col(key)]
    for name, dtype in COLUMN_TYPES.items():
        value = F.col("EDITS")[name]
        if isinstance(dtype, LongType):
            value = _whole_number(value)
        has = F.coalesce(F.map_contains_key(F.col("EDITS"), F.lit(name)), F.lit(False))
        out.append(F.when(has, value).otherwise(F.col(name)).alias(name))
    return joined.select(*out)


def apply_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Customer rows with winning edits applied; every input row kept once."""
    return apply_winners(customers, latest_per_column(valid_edits(edits)))
