"""The web-log report agrees, section by section, with the standalone jobs."""

from __future__ import annotations

import pytest

from quarry.plans import weblog_jobs as W
from quarry.plans.web_log_report import report_raw_log
from quarry.sources.tables import read_table
from quarry.sources.weblog import write_events


def test_report_sections_match_jobs(spark, medium_dir):
    report = W.web_log_report(spark, medium_dir).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r["section"], []).append(r)
    assert set(by_section) == {"bot_visits", "click_through_rate", "campaign_spread", "best_campaign",
                               "signup_rate", "revenue_per_visit", "signup_gtest", "days_for_confidence"}
    bots = W.bot_visit_count(spark, medium_dir).first()
    assert by_section["bot_visits"][0]["figures"]["bot_visits"] == bots["bot_visits"]
    ctr = W.click_through_rate(spark, medium_dir).first()
    assert by_section["click_through_rate"][0]["figures"]["ctr"] == pytest.approx(ctr["ctr"])
    spread = {(r["campaign"], r["query"]): r for r in W.campaign_conversion_spread(spark, medium_dir).collect()}
    got = {(r["campaign"], r["query"]): r["figures"] for r in by_section["campaign_spread"]}
    assert set(got) == set(spread)
    for key, figures in got.items():
        assert figures["conversions"] == spread[key]["conversions"]
        assert figures["std_dev"] == pytest.approx(spread[key]["std_dev"])
    best = W.best_campaign(spark, medium_dir).first()
    assert (by_section["best_campaign"][0]["campaign"], by_section["best_campaign"][0]["query"]) == (
        best["campaign"], best["query"])
    rates = {r["arm"]: r["rate"] for r in W.signup_rates(spark, medium_dir).collect()}
    assert {r["arm"]: r["figures"]["rate"] for r in by_section["signup_rate"]} == pytest.approx(rates)
    days = {r["metric"]: r["days"] for r in W.days_for_confidence(spark, medium_dir).collect()}
    assert {r["metric"]: r["figures"]["days"] for r in by_section["days_for_confidence"]} == days
    revenue = {r["arm"]: r["revenue_per_visit"] for r in W.revenue_per_visit(spark, medium_dir).collect()}
    assert {r["arm"]: r["figures"]["revenue_per_visit"] for r in by_section["revenue_per_visit"]} == pytest.approx(revenue)
    assert by_section["bot_visits"][0]["figures"]["bot_users"] == bots["bot_users"]
    tests = {r["arm_a"]: r["g_stat"] for r in W.arm_signup_gtests(spark, medium_dir).collect()}
    assert {r["arm"]: r["figures"]["g_stat"] for r in by_section["signup_gtest"]} == pytest.approx(tests)


def test_raw_log_report_holds_the_figures_of_the_jobs(spark, small_dir, tmp_out):
    events = read_table(spark, small_dir, "weblog")
    write_events(events, f"{tmp_out}/log")
    got = report_raw_log(spark, f"{tmp_out}/log", f"{tmp_out}/report").collect()
    value = {(r["figure"], r["arm"]): r["value"] for r in got if r["campaign"] is None}
    assert len(value) == 14
    assert value["bot_visits", None] == W.bot_visit_count(spark, small_dir).first()["bot_visits"]
    tests = {("signup_p_value", r["arm_a"]): r["p_value"] for r in W.arm_signup_gtests(spark, small_dir).collect()}
    assert {k: value[k] for k in tests} == pytest.approx(tests)
    spread = {(r["campaign"], r["query"]): r["std_dev"] for r in W.campaign_conversion_spread(spark, small_dir).collect()}
    assert {(r["campaign"], r["query"]): r["value"] for r in got if r["figure"] == "standard_deviation"} == pytest.approx(spread)


def test_raw_log_report_of_an_empty_log(spark, small_dir, tmp_out):
    write_events(read_table(spark, small_dir, "weblog").limit(0), f"{tmp_out}/log")
    got = report_raw_log(spark, f"{tmp_out}/log", f"{tmp_out}/report").collect()
    assert len(got) == 14 and all(r["campaign"] is None for r in got)


def test_best_campaign_is_the_pair_with_most_conversions(spark, medium_dir):
    spread = W.campaign_conversions(spark, medium_dir).toPandas().sort_values(
        ["conversions", "campaign", "query"], ascending=[False, True, True]).iloc[0]
    best = W.best_campaign(spark, medium_dir).first()
    assert (best["campaign"], best["query"], best["conversions"]) == (spread["campaign"], spread["query"], spread["conversions"])
    assert best["mean"] == pytest.approx(spread["conversions"] / W.human_visit_count(spark, medium_dir).first()[0])
