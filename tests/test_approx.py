"""Approximate queries stay inside their stated error bounds on the real tables."""

import bisect

from pulsegauge.operators import segments
from pulsegauge.plans import jobs


def _rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    # Any rank the value occupies may serve; it must lie within tol * n of the target rank.
    return lo - tol * n <= target <= hi + tol * n


def test_approx_quartiles_rank_error(spark, sf001):
    eng = jobs.post_engagement(spark, sf001).collect()
    got = {r["metric"]: r for r in jobs.approx_quartiles(spark, sf001).collect()}
    for metric in ("likes", "comments"):
        values = sorted(r[metric] for r in eng)
        row = got[metric]
        assert row["q1"] <= row["q2"] <= row["q3"]
        for name, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, row[name], q, 0.01), (metric, name, row[name])


def test_approx_month_quantiles_rank_error(spark, sf001):
    eng = jobs.engagement_stats_by_month(spark, sf001)
    months = {r["month"] for r in eng.collect()}
    got = {r["month"]: r for r in jobs.approx_engagement_quantiles_by_month(spark, sf001).collect()}
    assert set(got) == months
    per_post = segments.with_month(jobs._engagement(spark, sf001, ["created_at"])).collect()
    for month, row in got.items():
        values = sorted(r["engagement"] for r in per_post if r["month"] == month)
        assert row["n_posts"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, row[name], q, 0.01), (month, name)


def test_approx_distinct_engagers_error(spark, sf001):
    exact = {r["post_id"]: r["engagers"] for r in jobs.distinct_engagers_per_post(spark, sf001).collect()}
    approx = {r["post_id"]: r["engagers"] for r in jobs.approx_distinct_engagers_per_post(spark, sf001).collect()}
    assert set(exact) == set(approx)
    close = 0
    for post, e in exact.items():
        a = approx[post]
        assert a >= 0
        if e == 0:
            assert a == 0
        if abs(a - e) <= 0.05 * e:
            close += 1
    assert close >= 0.95 * len(exact)
