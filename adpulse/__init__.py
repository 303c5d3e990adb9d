"""adpulse: user-acquisition analytics on Spark.

Daily ad-network reports land as JSON pages; adpulse validates and normalizes
them into typed, date-partitioned stats tables, and computes the figures a
marketing team reads every morning from the daily funnel and the KPI segment
aggregate: spend and cost per install by network, matured-cohort economics,
day-over-day spend movers, best and worst ad sets, and daily, weekly and
monthly engagement KPIs.

Every operation is a function from DataFrames to a DataFrame, built from
native Spark column expressions so that Catalyst can prune, push down and
code-generate the whole plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
