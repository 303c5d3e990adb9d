"""Report, KPI, audit, normalizer and loader plans: functions from DataFrames to DataFrames."""
