"""The end-to-end web-log report.

One nested record set answers the whole analysis: bot visits, the
click-through rate of human traffic, the spread of conversions across the
campaigns sharing a query, the best campaign, the signup rate and revenue
per visit of every experiment arm, the G-tests between arms and the days an
experiment needs. Each section is a set of rows (section, its keys, a map of
named figures), so the per-campaign section stays as distributed as the
conversions it comes from instead of being packed into one record.

The log is read for the bot set, for the conversions, and once for all
traffic and experiment figures; the results are written as tables that the
sections share.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bots as B
from quarry.operators import experiments as X
from quarry.operators import funnel as U
from quarry.session import materialize
from quarry.sources.sinks import write_report
from quarry.sources.weblog import read_events

KEYS = {"campaign": "string", "query": "string", "arm": "int", "other_arm": "int", "metric": "string"}


def _section(df: DataFrame, name: str, figures: list[str], **keys: Column) -> DataFrame:
    """Rows of one report section with the common schema."""
    key_cols = [(keys[k] if k in keys else F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()]
    figures_map = F.create_map(*[x for f in figures for x in (F.lit(f), F.col(f).cast("double"))])
    return df.select(F.lit(name).alias("section"), *key_cols, figures_map.alias("figures"))


def web_log_report(events: DataFrame) -> DataFrame:
    """(section, campaign, query, arm, other_arm, metric, figures) rows of the whole report."""
    with ThreadPoolExecutor(1) as pool:  # conversions need no bot set
        converting = pool.submit(lambda: materialize(U.campaign_conversions(events), "conversions"))
        totals = materialize(X.traffic_totals(events, B.bot_set(events)), "traffic-totals")
        conversions = converting.result()
    arms = X.arms_of_totals(totals)
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    parts = [
        _section(totals, "bot_visits", ["bot_users", "bot_visits"]),
        _section(totals.withColumn("ctr", rate("human_adclicks", "human_visits")), "click_through_rate", ["human_adclicks", "human_visits", "ctr"]),
        _section(U.campaign_conversion_spread(conversions), "campaign_spread", ["conversions", "std_dev"],
                 campaign=F.col("campaign"), query=F.col("query")),
        _section(U.best_campaign(conversions, totals.select("human_visits")), "best_campaign", ["conversions", "human_visits", "mean"],
                 campaign=F.col("campaign"), query=F.col("query")),
        _section(arms.withColumn("rate", rate("signups", "human_users")), "signup_rate",
                 ["signups", "human_users", "rate"], arm=F.col("arm")),
        _section(arms.withColumn("revenue_per_visit", rate("orders", "human_visits")), "revenue_per_visit",
                 ["orders", "human_visits", "revenue_per_visit"], arm=F.col("arm")),
        _section(X.arm_signup_gtests(arms), "signup_gtest",
                 ["signups_a", "landings_a", "signups_b", "landings_b", "g_stat", "p_value"],
                 arm=F.col("arm_a"), other_arm=F.col("arm_b")),
        _section(X.days_for_confidence(arms), "days_for_confidence", ["population", "sample_size", "days"],
                 metric=F.col("metric")),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def write_web_log_report(events: DataFrame, path: str) -> DataFrame:
    """Build the report and write it as JSON lines; returns the report."""
    report = web_log_report(events)
    write_report(report, path)
    return report


# Figures of the flat report: section, figure and metric they come from.
FIGURES = {
    "bot_visits": ("bot_visits", "bot_visits", None),
    "click_through_rate": ("click_through_rate", "ctr", None),
    "signup_rate": ("signup_rate", "rate", None),
    "revenue_per_visit": ("revenue_per_visit", "revenue_per_visit", None),
    "signup_p_value": ("signup_gtest", "p_value", None),
    "signup_days": ("days_for_confidence", "days", "signups"),
    "order_days": ("days_for_confidence", "days", "orders"),
    "standard_deviation": ("campaign_spread", "std_dev", None),
    "highest_mean": ("best_campaign", "mean", None),
}
FIGURE_SCHEMA = "figure string, arm int, campaign string, query string, value double"


def single_figures(report: DataFrame) -> DataFrame:
    """The report as one row per figure: (figure, arm, campaign, query, value)."""
    of_section = [F.when((F.col("section") == section) & F.col("metric").eqNullSafe(F.lit(metric)),
                         F.struct(F.lit(name).alias("figure"), F.col("figures")[figure].alias("value")))
                  for name, (section, figure, metric) in FIGURES.items()]
    return report.select(F.coalesce(*of_section).alias("f"), "arm", "campaign", "query").select(
        "f.figure", "arm", "campaign", "query", "f.value")


def report_raw_log(spark: SparkSession, log: str | list[str], output: str) -> DataFrame:
    """The whole job from the site log's JSON lines to the report's figures, written as JSON to ``output`` and read back.

    A malformed line stops the job. The log is parsed once and kept as a table for all figures.
    """
    events = materialize(read_events(spark, log), "site-log")
    write_report(single_figures(web_log_report(events)), output)
    return spark.read.schema(FIGURE_SCHEMA).json(output)
