"""Why spend and return differ: unusual days, causes of a changed cost per install, returns to expect.

All reports aggregate the funnel by ad set or campaign and day first, with
partial sums before the shuffle, and then work on those sums.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, day_window
from adpulse.functions.numbers import lenient_number, ratio
from adpulse.plans.funnel_reports import ADSET_KEYS, ADSET_LTV_FACTOR, SPEND, adset_rows

CAMPAIGN_KEYS = ["network", "campaign_name"]
LEAST_HISTORY = 4


def _twice_median(values: Column) -> Column:
    """Twice the median of an array: the sum of its middle two values, so that decimals stay exact."""
    ordered = F.array_sort(values)
    return F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))


def unusual_spend(funnel: DataFrame, weeks: int = 8, k: float = 5) -> DataFrame:
    """Days on which a campaign's spend lies far from what it spent on that weekday before.

    A day is compared with the median of the same weekday of up to `weeks`
    preceding weeks; it is unusual if it lies more than `k` times the median
    deviation away.  Days without rows count as 0 from a campaign's first date
    to the table's last, so a campaign that stops shows up.  Days with fewer
    than four earlier values aren't judged.
    """
    by_date = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("date")
    end = funnel.agg(F.date_add(F.max("date"), 1)).scalar()
    daily = funnel.where(F.col("network").isNotNull() & F.col("campaign_name").isNotNull()).groupBy(*CAMPAIGN_KEYS, "date").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(SPEND).alias("spend"))
    # Every row also stands for the days without rows that follow it.
    until = daily.withColumn("until", F.date_sub(F.coalesce(F.lead("date").over(by_date), end), 1))
    days = until.select(*CAMPAIGN_KEYS, "spend", F.posexplode(F.sequence("date", "until")).alias("later", "date")).withColumn(
        "spend", F.when(F.col("later") == 0, F.col("spend")).otherwise(F.lit(0).cast(SPEND)))

    same_weekday = Window.partitionBy(*CAMPAIGN_KEYS, F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    judged = days.withColumn("history", F.collect_list("spend").over(same_weekday)).where(F.size("history") >= LEAST_HISTORY)
    centred = judged.withColumn("twice_baseline", _twice_median(F.col("history")))
    distance = lambda value: F.abs(value * 2 - F.col("twice_baseline"))
    spread = centred.withColumn("four_deviations", _twice_median(F.transform("history", distance)))
    return spread.where(distance(F.col("spend")) * 2 > F.col("four_deviations") * F.lit(k)).select(
        "date", *CAMPAIGN_KEYS, "spend", (F.col("twice_baseline").cast("double") / 2).alias("baseline"),
        (F.col("four_deviations").cast("double") / 4).alias("deviation"))


def cpi_change_effects(funnel: DataFrame, day) -> DataFrame:
    """What made cost per install change from D-1 to D, down network, campaign and ad set.

    An ad set's effect is how much it moved the overall cost per install.  Its
    price effect comes from its own cost per install, its mix effect from
    installs moving to or from it; one that starts or stops has only the latter.
    Effects add up to those of the level above and, in the total, to the change.
    """
    d = as_date(day)
    on_day = {0: F.col("date") == F.lit(d - _dt.timedelta(days=1)), 1: F.col("date") == F.lit(d)}
    value = lambda c, i: F.coalesce(F.sum(F.when(on_day[i], c)), F.lit(0)).cast("double")
    installs = lenient_number("installs")
    adsets = adset_rows(funnel, d - _dt.timedelta(days=1), d).groupBy(*ADSET_KEYS).agg(
        *[value(F.col("spend"), i).alias(f"s{i}") for i in on_day], *[value(installs, i).alias(f"i{i}") for i in on_day])
    sums = [f"{c}{i}" for c in "si" for i in on_day]
    whole = adsets.agg(F.struct(*[F.sum(c).alias(c) for c in sums]).alias("whole")).scalar()
    shared = adsets.withColumn("all", whole).where("all.i0 > 0 AND all.i1 > 0")

    s0, s1, i0, i1 = (F.col(c) for c in ("s0", "s1", "i0", "i1"))
    all_ = {c: F.col(f"all.{c}") for c in sums}
    before, after = i0 / all_["i0"], i1 / all_["i1"]
    effect = s1 / all_["i1"] - s0 / all_["i0"] - (after - before) * all_["s0"] / all_["i0"]
    price = F.when((i0 > 0) & (i1 > 0), (before + after) / 2 * (F.try_divide(s1, i1) - F.try_divide(s0, i0))).otherwise(0.0)
    effects = shared.select(*ADSET_KEYS, *sums, price.alias("price_effect"), (effect - price).alias("mix_effect"))

    rolled = effects.rollup(*ADSET_KEYS).agg(*[F.sum(c).alias(c) for c in (*sums, "price_effect", "mix_effect")], F.grouping_id().alias("above"))
    # grouping_id has a bit for every name that a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(v) for pair in {0: "adset", 1: "campaign", 3: "network", 7: "total"}.items() for v in pair]), F.col("above").cast("int"))
    cpi = lambda i: F.when(F.col(f"i{i}") > 0, ratio(f"s{i}", f"i{i}"))
    return rolled.select(level.alias("level"), *ADSET_KEYS, cpi(0).alias("cpi_prev"), cpi(1).alias("cpi_curr"), "price_effect", "mix_effect")


def adset_expected_return(funnel: DataFrame, day, ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """All ad sets of D-14 ... D-6 by the return per install to expect from them.

    An ad set's own return counts the more, the more installs back it; the rest
    is its network's mean (empirical Bayes, after Bühlmann and Straub).  How far
    to trust it follows from how much returns vary from day to day within ad
    sets against how much they vary between them.  Rows without a readable
    spend, install count or predicted value are left out.
    """
    first, last = day_window(day, -14, -6)
    value = lenient_number("total_predicted_value") * F.lit(ltv_factor) - F.col("spend").cast("double")
    rows = adset_rows(funnel, first, last).select(*ADSET_KEYS, "date", lenient_number("installs").alias("m"), value.alias("value"))
    daily = rows.where("m IS NOT NULL AND value IS NOT NULL").groupBy(*ADSET_KEYS, "date").agg(F.sum("m").alias("m"), F.sum("value").alias("value"))
    # One entry per day of the window.
    adsets = daily.groupBy(*ADSET_KEYS).agg(F.sum("m").alias("installs"), F.sum("value").alias("value"), F.collect_list(F.struct("m", "value")).alias("days"))
    adsets = adsets.where("installs > 0").withColumn("roas", F.col("value") / F.col("installs")).withColumn("days", F.filter("days", lambda t: t["m"] > 0))
    scatter = F.aggregate("days", F.lit(0.0), lambda sum_, t: sum_ + t["m"] * F.pow(t["value"] / t["m"] - F.col("roas"), F.lit(2)))
    adsets = adsets.select(*ADSET_KEYS, "installs", "roas", scatter.alias("scatter"), (F.size("days") - 1).alias("freedom"))

    m, x = F.col("installs"), F.col("roas")
    networks = adsets.groupBy("network").agg(
        F.count(F.lit(1)).alias("n"), F.sum("installs").alias("all_installs"), F.sum(m * m).alias("squares"),
        ratio(F.sum(m * x), F.sum("installs")).alias("mean"), ratio(F.sum("scatter"), F.sum("freedom")).alias("within"))
    apart = adsets.join(networks, "network").groupBy("network").agg(F.sum(m * F.pow(x - F.col("mean"), F.lit(2))).alias("apart"))
    spread = ratio(F.col("apart") - (F.col("n") - 1) * F.col("within"), F.col("all_installs") - F.col("squares") / F.col("all_installs"))
    known = networks.join(apart, "network").select("network", "mean", "within", spread.alias("between"))

    trusted = F.when(F.col("between") > 0, ratio(m, m + F.col("within") / F.col("between")))
    out = adsets.join(known, "network").withColumn("credibility", F.coalesce(trusted, F.lit(0.0)))
    expected = F.col("credibility") * x + (1 - F.col("credibility")) * F.col("mean")
    return out.select(*ADSET_KEYS, "installs", "roas", "credibility", expected.alias("expected_roas")).orderBy(F.desc("expected_roas"), *ADSET_KEYS)
