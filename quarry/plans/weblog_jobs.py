"""Web-log jobs over ``<folder>/weblog.parquet``.

Bot detection runs once per job; its result is written as a table in the
shared checkpoint folder and then joined, broadcast only when its counted
size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import cohorts
from quarry.operators import bots as B
from quarry.operators import experiments as X
from quarry.operators import funnel as U
from quarry.operators import traffic as T
from quarry.operators import user_metrics as M
from quarry.operators.attribution import campaign_attribution as attribute_orders
from quarry.plans import web_log_report as R
from quarry.session import materialize
from quarry.sources.tables import read_table
from quarry.sources.weblog import clean_events


def _weblog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weblog")


def _with_bots(spark: SparkSession, folder: str):
    events = _weblog(spark, folder)
    return events, B.bot_set(events)


def load_weblog(spark: SparkSession, folder: str) -> DataFrame:
    return clean_events(_weblog(spark, folder))


def detect_bots(spark: SparkSession, folder: str) -> DataFrame:
    return B.bot_set(_weblog(spark, folder))


def bot_events(spark: SparkSession, folder: str) -> DataFrame:
    return B.bot_events(*_with_bots(spark, folder))


def human_events(spark: SparkSession, folder: str) -> DataFrame:
    return B.human_events(*_with_bots(spark, folder))


def flag_bot_events(spark: SparkSession, folder: str) -> DataFrame:
    return B.flag_bot_events(*_with_bots(spark, folder))


def bot_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.bot_visit_count(*_with_bots(spark, folder))


def human_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.human_visit_count(*_with_bots(spark, folder))


def human_user_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.human_user_count(*_with_bots(spark, folder))


def human_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.human_action_counts(*_with_bots(spark, folder))


def click_through_rate(spark: SparkSession, folder: str) -> DataFrame:
    return T.click_through_rate(*_with_bots(spark, folder))


def daily_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.daily_traffic_summary(*_with_bots(spark, folder))


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_daily_reach(*_with_bots(spark, folder))


def campaign_click_through_rates(spark: SparkSession, folder: str) -> DataFrame:
    return T.campaign_click_through_rates(*_with_bots(spark, folder))


def search_query_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.search_query_counts(_weblog(spark, folder))


def visit_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return U.visit_event_dedup(_weblog(spark, folder))


def converted_visits(spark: SparkSession, folder: str) -> DataFrame:
    return U.converted_visits(_weblog(spark, folder))


def campaign_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return U.campaign_conversions(_weblog(spark, folder))


def campaign_conversion_spread(spark: SparkSession, folder: str) -> DataFrame:
    return U.campaign_conversion_spread(U.campaign_conversions(_weblog(spark, folder)))


def campaign_query_map(spark: SparkSession, folder: str) -> DataFrame:
    return U.campaign_query_map(U.campaign_conversions(_weblog(spark, folder)))


def best_campaign(spark: SparkSession, folder: str) -> DataFrame:
    events, bots = _with_bots(spark, folder)
    return U.best_campaign(U.campaign_conversions(events), T.human_visit_count(events, bots))


def experiment_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.experiment_cell_counts(*_with_bots(spark, folder))


def experiment_arm_counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.experiment_arm_counts(*_with_bots(spark, folder))


def signup_rates(spark: SparkSession, folder: str) -> DataFrame:
    return X.signup_rates(*_with_bots(spark, folder))


def revenue_per_visit(spark: SparkSession, folder: str) -> DataFrame:
    return X.revenue_per_visit(*_with_bots(spark, folder))


def arm_funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return X.arm_funnel_summary(*_with_bots(spark, folder))


def arm_signup_gtests(spark: SparkSession, folder: str) -> DataFrame:
    return X.arm_signup_gtests(X.experiment_arm_counts(*_with_bots(spark, folder)))


def order_gtests(spark: SparkSession, folder: str) -> DataFrame:
    return X.arm_order_gtests(X.experiment_arm_counts(*_with_bots(spark, folder)))


def campaign_time_to_order(spark: SparkSession, folder: str) -> DataFrame:
    return U.campaign_time_to_order(_weblog(spark, folder))


def campaign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.campaign_cohorts(*_with_bots(spark, folder))


def days_for_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return X.days_for_confidence(X.experiment_arm_counts(*_with_bots(spark, folder)))


def web_log_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.web_log_report(_weblog(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_orders(_weblog(spark, folder))


def experiment_metric_tests(spark: SparkSession, folder: str) -> DataFrame:
    return M.arm_metric_tests(materialize(M.user_measures(*_with_bots(spark, folder)), "user-measures"))
