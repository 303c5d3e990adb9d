"""Missing network names in the funnel, restored from the campaign where only one network runs it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.plans.funnel_reports import SPEND


def missing_networks(funnel: DataFrame) -> DataFrame:
    """Per campaign with rows that lack a network: how many, and which networks its other rows name.

    `network` is the only candidate.  With several it stays NULL, however large
    the majority; a NULL campaign tells nothing.
    """
    missing, named = F.col("network").isNull(), F.col("network").isNotNull() & F.col("campaign_name").isNotNull()
    campaigns = funnel.groupBy("campaign_name").agg(
        F.count(F.when(missing, 1)).alias("missing_rows"),
        F.sum(F.when(missing, F.col("spend"))).cast(SPEND).alias("missing_spend"),
        F.count(F.when(named, 1)).alias("known_rows"),
        F.array_sort(F.collect_set(F.when(named, F.col("network")))).alias("candidates"))
    return campaigns.where("missing_rows > 0").withColumn("network", F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0))))


def restored_funnel(funnel: DataFrame, found: DataFrame) -> DataFrame:
    """All rows of the funnel, with the networks that `missing_networks` found filled in.

    Only rows without a network are joined; the others pass by.
    """
    names = found.where(F.col("network").isNotNull()).select("campaign_name", F.col("network").alias("found"))
    lacking = funnel.where(F.col("network").isNull()).join(names, "campaign_name", "left")
    filled = lacking.withColumn("network", F.col("found")).select(*funnel.columns)
    return funnel.where(F.col("network").isNotNull()).unionByName(filled)
