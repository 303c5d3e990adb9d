"""Reusable relational shapes: totals, run-date expansion, top-k, calendar roll-ups, repeats."""

from adpulse.operators.shapes import (
    with_total_row,
    expand_to_run_dates,
    window_sums,
    top_k,
    top_k_per,
    calendar_rollup,
)

__all__ = [
    "with_total_row",
    "expand_to_run_dates",
    "window_sums",
    "top_k",
    "top_k_per",
    "calendar_rollup",
]
