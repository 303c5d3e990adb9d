"""Incremental jobs: Structured Streaming over landed pages, funnel rows and KPI rows."""
