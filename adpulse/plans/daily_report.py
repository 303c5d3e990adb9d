"""The daily marketing report: every section as display rows, plus the CSV extract.

The report is one table of tables: a row per displayed line with its
``section``, 1-based ``line`` (0 is the header), the column names and the
cells as text.  Sections, in report order: network overview, fifteen-day
KPIs, matured cohort, spend movers, best and worst ad sets.  The last row
names the folder the funnel extract was written to, the mail's attachment.

Every section is computed by its own report plan; each is bounded (at most
k rows, one per network, or fifteen days), so numbering its lines in one
window is cheap.  HTML layout and mail delivery are left to the mailer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.display import count_text, money_text, percent_text, round_half_even_cents
from adpulse.plans import funnel_reports as fr
from adpulse.plans import kpi
from adpulse.sources.sinks import write_csv_extract

SECTIONS = ["network_overview", "kpi_daily", "matured_cohort", "spend_movers", "best_adsets", "worst_adsets"]
LINE_SCHEMA = "section string, line int, columns array<string>, cells array<string>"


def _lines(section: str, typed: DataFrame, order: list[Column],
           shown: Callable[[], list[Column]]) -> DataFrame:
    """Number the (small) typed report in its order, format it, and emit header and body lines."""
    numbered = typed.withColumn("_line", F.row_number().over(Window.orderBy(*order)))
    formatted = numbered.select("_line", *shown())
    names = [c for c in formatted.columns if c != "_line"]
    header = typed.sparkSession.createDataFrame([(section, 0, names, names)], LINE_SCHEMA)
    body = formatted.select(
        F.lit(section).alias("section"),
        F.col("_line").cast("int").alias("line"),
        F.array(*[F.lit(n) for n in names]).alias("columns"),
        F.array(*[F.col(n).cast("string") for n in names]).alias("cells"),
    )
    return header.unionByName(body)


def daily_report(funnel: DataFrame, kpi_rows: DataFrame, day, extract_dir: str, matured_day=None,
                 adset_day=None, edition: str = "en_US", k: int = 10, min_installs: float = 30) -> DataFrame:
    """All sections of the daily report for run date D; writes the funnel extract to ``extract_dir``.

    ``matured_day`` and ``adset_day`` default to D; they exist so that a
    report can be re-run for sections whose input was not ready on D.
    """
    matured_day = matured_day or day
    adset_day = adset_day or day
    keys = [F.col(c).asc() for c in fr.ADSET_KEYS]
    money = ("spend", "cpi", "ultv", "roas")

    def adset_cells():
        return [*fr.ADSET_KEYS, *[money_text(c).alias(c) for c in money]]

    parts = [
        _lines(
            "network_overview", fr.network_overview(funnel, day),
            [F.when(F.col("network") == "Total", 1).otherwise(0), F.col("spend").desc(), F.col("network")],
            lambda: ["network", money_text(round_half_even_cents("spend")).alias("spend"),
                     count_text("installs").alias("installs"), money_text(round_half_even_cents("cpi")).alias("cpi")],
        ),
        _lines(
            "kpi_daily", kpi.kpi_daily(kpi_rows, day, edition), [F.col("date").desc()],
            lambda: [F.date_format("date", "yyyy-MM-dd").alias("date"),
                     *[count_text(c).alias(c) for c in ("mhu", "dau_28", "mhdau", "dau", "installs")]],
        ),
        _lines(
            "matured_cohort", fr.matured_cohort(funnel, matured_day),
            [F.col("spend").desc_nulls_last(), F.col("network").asc_nulls_first()],
            lambda: ["network", money_text("spend").alias("spend"), count_text("installs").alias("installs"),
                     *[money_text(c).alias(c) for c in ("cpi", "ultv", "roas")],
                     percent_text("d7_rr").alias("d7_rr"), money_text("cpd7").alias("cpd7")],
        ),
        _lines(
            "spend_movers", fr.spend_movers(funnel, day, k),
            [F.abs("change").desc_nulls_last(), F.col("change").desc_nulls_last(), *keys],
            lambda: [*fr.ADSET_KEYS, *[money_text(c).alias(c) for c in ("spend_prev", "spend_curr", "change")]],
        ),
        _lines("best_adsets", fr.best_adsets(funnel, adset_day, k, min_installs),
               [F.col("roas").desc(), *keys], adset_cells),
        _lines("worst_adsets", fr.worst_adsets(funnel, adset_day, k, min_installs),
               [F.col("roas").asc(), *keys], adset_cells),
    ]
    write_csv_extract(fr.funnel_extract(funnel, day), extract_dir)
    attachment = funnel.sparkSession.createDataFrame(
        [("attachment", 1, ["funnel_extract_csv"], [extract_dir])], LINE_SCHEMA
    )
    out = parts[0]
    for p in parts[1:] + [attachment]:
        out = out.unionByName(p)
    order = F.array_position(F.array(*[F.lit(s) for s in SECTIONS + ["attachment"]]), F.col("section"))
    return out.orderBy(order, "line")
