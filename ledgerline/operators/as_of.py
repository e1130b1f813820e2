"""Customer records as they were at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CUSTOMER_COLUMNS
from .edits import apply_winners, valid_edits
from .picking import pick_one


def records_at(asks: DataFrame, history: DataFrame, edits: DataFrame) -> DataFrame:
    """What was on file for each of ``asks`` (REQUEST_ID, SSN, REQUESTED_AT): REQUEST_ID and the customer columns.

    ``history`` has the customer versions with VALID_FROM and VALID_TO. Of several
    in force, the one with the lowest card number counts. Edits apply that were made after
    this version came into force and not after the moment asked for. An ask without a
    version in force has no row.

    Edits and asks of a person are put in one order of time, and a running
    maximum finds the edit that counts, so many asks about a much-edited person
    don't multiply.
    """
    moment, since = F.col("REQUESTED_AT"), F.col("VALID_FROM")
    in_force = (since.isNull() | (since <= moment)) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > moment))
    found = pick_one(asks.join(history, "SSN").where(in_force), ["REQUEST_ID"],
                     [F.col("CREDIT_CARD_NO").isNull(), "CREDIT_CARD_NO", "VALID_FROM"], [*CUSTOMER_COLUMNS, "VALID_FROM", "REQUESTED_AT"])
    version = ["SSN", "SINCE"]
    dated = found.withColumn("SINCE", F.coalesce(F.unix_micros("VALID_FROM"), F.lit(-1 << 63).cast("long")))
    changes = (valid_edits(edits).join(dated.select(*version).distinct(), "SSN")
               .withColumn("AT", F.unix_micros("EDITED_AT")).where(F.col("AT") > F.col("SINCE"))
               .select(*version, "COLUMN_NAME", "AT", F.struct("SEQ", "NEW_VALUE").alias("EDIT"), F.lit(None).cast("long").alias("REQUEST_ID")))
    # An ask looks at each column that has edits: at most one row per customer column.
    looks = dated.select(*version, "REQUEST_ID", F.unix_micros("REQUESTED_AT").alias("AT")).join(
        changes.select(*version, "COLUMN_NAME").distinct(), version)
    upto = Window.partitionBy(*version, "COLUMN_NAME").orderBy("AT").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    winners = (changes.unionByName(looks, allowMissingColumns=True).withColumn("EDIT", F.max("EDIT").over(upto))
               .where(F.col("REQUEST_ID").isNotNull() & F.col("EDIT").isNotNull())
               .select("REQUEST_ID", "COLUMN_NAME", "EDIT.NEW_VALUE"))
    return apply_winners(found, winners, "REQUEST_ID")
