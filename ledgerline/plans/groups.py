"""Identity grouping jobs: people linked through shared cards or shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalized_email
from ..operators.components import connected_components, star_edges
from ..sources import tables
from . import inputs

TEN_DIGIT_PHONE = r"^\([0-9]{3}\)[0-9]{3}-[0-9]{4}$"


def group_people(people: DataFrame, memberships: list[DataFrame]) -> DataFrame:
    """SSN to GROUP_ID (smallest linked SSN) for people linked through shared keys.

    ``memberships`` are DataFrames of (SSN, K): a person holding key K.
    """
    edges = None
    for m in memberships:
        e = star_edges(m, "SSN", "K")
        edges = e if edges is None else edges.unionByName(e)
    nodes = people.select(F.col("SSN").alias("NODE"))
    comp = connected_components(nodes, edges)
    return comp.select(F.col("NODE").alias("SSN"), F.col("COMPONENT").alias("GROUP_ID"))


def cardholder_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People linked through shared card numbers, directly or in chains."""
    rows = tables.cardholders(spark, tables_dir).select("SSN", "CREDIT_CARD_NO")
    people = rows.select("SSN").distinct()
    cards = rows.select("SSN", F.col("CREDIT_CARD_NO").alias("K"))
    groups = group_people(people, [cards])
    sizes = groups.groupBy("GROUP_ID").agg(F.count(F.lit(1)).alias("GROUP_SSNS"))
    card_counts = (rows.where(F.col("CREDIT_CARD_NO").isNotNull())
                   .join(groups, "SSN")
                   .groupBy("GROUP_ID")
                   .agg(F.countDistinct("CREDIT_CARD_NO").alias("GROUP_CARDS")))
    return (groups.join(sizes, "GROUP_ID").join(card_counts, "GROUP_ID", "left")
            .select("SSN", "GROUP_ID", "GROUP_SSNS",
                    F.coalesce("GROUP_CARDS", F.lit(0)).cast("long").alias("GROUP_CARDS")))


def shared_contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People linked through a shared ten-digit phone or e-mail, directly or in chains."""
    customers = inputs.customers(spark, tables_dir)
    people = customers.select("SSN").distinct()
    phones = customers.select(
        "SSN", F.when(F.col("CUST_PHONE").rlike(TEN_DIGIT_PHONE),
                      F.concat(F.lit("phone:"), F.col("CUST_PHONE"))).alias("K"))
    emails = customers.select(
        "SSN", F.concat(F.lit("email:"), normalized_email(F.col("CUST_EMAIL"))).alias("K"))
    groups = group_people(people, [phones, emails])
    sizes = groups.groupBy("GROUP_ID").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return groups.join(sizes, "GROUP_ID").select("SSN", "GROUP_ID", "GROUP_SIZE")
