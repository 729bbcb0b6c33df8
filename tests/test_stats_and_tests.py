"""Statistics, outliers and significance tests on a small hand-checked table."""

import math

import pytest

from pulsegauge.functions.tdist import t_two_sided_p
from pulsegauge.operators import inference, outliers, stats

# Ten posts: likes and comments chosen so every statistic can be checked by hand.
LIKES = [0, 1, 1, 1, 1, 2, 2, 2, 4, 5]
COMMENTS = [0, 1, 0, 2, 1, 1, 2, 1, 3, 1]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(i + 1, x, y) for i, (x, y) in enumerate(zip(LIKES, COMMENTS))]
    return spark.createDataFrame(rows, "post_id long, likes long, comments long")


def _by_metric(df):
    return {r["metric"]: r.asDict() for r in df.collect()}


def test_centre_spread_and_shape(ten):
    got = _by_metric(
        stats.profile(ten, ["mean", "median", "mode", "q1", "q3", "iqr", "stddev", "stddev_pop", "skewness"])
    )
    assert got["likes"]["mean"] == pytest.approx(1.9)
    assert got["likes"]["median"] == pytest.approx(1.5)
    assert got["likes"]["mode"] == 1
    assert (got["likes"]["q1"], got["likes"]["q3"], got["likes"]["iqr"]) == (1.0, 2.0, 1.0)
    assert got["likes"]["stddev"] == pytest.approx(1.523884, abs=1e-6)
    assert got["likes"]["stddev_pop"] == pytest.approx(1.445683, abs=1e-6)
    assert got["likes"]["skewness"] == pytest.approx(0.969062, abs=1e-6)
    assert got["comments"]["mean"] == pytest.approx(1.2)
    assert got["comments"]["median"] == pytest.approx(1.0)
    assert (got["comments"]["q1"], got["comments"]["q3"]) == (1.0, 1.75)
    assert got["comments"]["stddev"] == pytest.approx(0.918937, abs=1e-6)
    assert got["comments"]["skewness"] == pytest.approx(0.507130, abs=1e-6)


def test_quartile_order_law(ten):
    for r in stats.profile(ten, ["q1", "q2", "q3"]).collect():
        assert r["q1"] <= r["q2"] <= r["q3"]


def test_fences_and_outliers(ten):
    fences = _by_metric(outliers.outlier_fences(ten))
    assert (fences["likes"]["lower_fence"], fences["likes"]["upper_fence"]) == (-0.5, 3.5)
    assert (fences["comments"]["lower_fence"], fences["comments"]["upper_fence"]) == (-0.125, 2.875)
    out = {(r["metric"], r["post_id"], r["side"]) for r in outliers.iqr_outliers(ten).collect()}
    assert out == {("likes", 9, "high"), ("likes", 10, "high"), ("comments", 9, "high")}
    fixed = {r["post_id"] for r in outliers.threshold_outliers(ten, "likes", 4).collect()}
    assert fixed == {9, 10}


def test_value_distribution_sums(ten):
    rows = stats.value_distribution(ten).collect()
    for metric in ("likes", "comments"):
        mine = [r for r in rows if r["metric"] == metric]
        assert sum(r["posts"] for r in mine) == 10
        assert sum(r["share"] for r in mine) == pytest.approx(1.0)


def test_mode_ties_pick_smallest(spark):
    df = spark.createDataFrame([(1, 3, 0), (2, 3, 0), (3, 1, 0), (4, 1, 0)], "post_id long, likes long, comments long")
    got = _by_metric(stats.mode_with_frequency(df))
    assert (got["likes"]["mode"], got["likes"]["frequency"]) == (1, 2)
    assert _by_metric(stats.profile(df, ["mode"]))["likes"]["mode"] == 1


def test_single_row_and_constant_column(spark):
    one = spark.createDataFrame([(1, 5, 2)], "post_id long, likes long, comments long")
    got = _by_metric(stats.profile(one, ["stddev", "stddev_pop", "skewness"]))
    assert got["likes"]["stddev"] is None
    assert got["likes"]["stddev_pop"] == 0.0
    assert got["likes"]["skewness"] is None
    const = spark.createDataFrame([(i, 2, i % 3) for i in range(6)], "post_id long, likes long, comments long")
    r = inference.correlation(const).first()
    assert r["r"] is None
    t = inference.correlation_test(const).first()
    assert t["t"] is None and t["p_value"] is None and t["significant"] is None


def test_correlation_and_mean_difference_tests(ten):
    c = inference.correlation_test(ten).first()
    assert c["r"] == pytest.approx(0.491940, abs=1e-6)
    assert c["t"] == pytest.approx(1.598172, abs=1e-6)
    assert c["df"] == 8
    assert c["p_value"] == pytest.approx(0.148672, abs=1e-6)
    assert c["significant"] is False
    expected = {
        "paired": (1.655032, 9, 0.132303),
        "student": (1.243933, 18, 0.229481),
        "welch": (1.243933, 14.781022, 0.232891),
    }
    for method, (t, df, p) in expected.items():
        r = inference.mean_difference_test(ten, method=method).first()
        assert r["t"] == pytest.approx(t, abs=1e-6)
        assert r["df"] == pytest.approx(df, abs=1e-6)
        assert r["p_value"] == pytest.approx(p, abs=1e-6)


def test_report_matches_single_tests(ten):
    report = {r["test"]: r for r in inference.likes_comments_tests(ten).collect()}
    assert set(report) == {"pearson", "paired", "student", "welch"}
    assert report["pearson"]["estimate"] == pytest.approx(0.491940, abs=1e-6)
    assert report["welch"]["df"] == pytest.approx(14.781022, abs=1e-6)
    assert report["paired"]["p_value"] == pytest.approx(0.132303, abs=1e-6)


def test_perfect_correlation_gives_zero_p(spark):
    df = spark.createDataFrame([(i, i, 2 * i) for i in range(5)], "post_id long, likes long, comments long")
    r = inference.correlation_test(df).first()
    assert r["r"] == pytest.approx(1.0)
    assert r["t"] is None and r["p_value"] == 0.0 and r["significant"] is True


def test_t_tail_against_normal_limit():
    # For very large df the t distribution approaches the standard normal.
    for t in (0.5, 1.96, 3.0):
        assert t_two_sided_p(t, 1e9) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-6)
    assert t_two_sided_p(0.0, 10) == 1.0
    assert t_two_sided_p(None, 10) is None


def test_compare_distributions_per_group(spark):
    rows = [(i, i % 2, v, c) for i, (v, c) in enumerate(zip(LIKES * 2, COMMENTS * 2))]
    df = spark.createDataFrame(rows, "post_id long, g long, likes long, comments long")
    whole = stats.compare_distributions(df.where("g = 0")).first()
    per = {r["g"]: r for r in stats.compare_distributions(df, by=["g"]).collect()}
    assert set(per) == {0, 1}
    assert per[0]["likes_stddev"] == pytest.approx(whole["likes_stddev"])
    assert per[0]["wider"] == whole["wider"]


def test_label_at_another_quantile(spark):
    from pulsegauge.operators import features

    rows = [(i, i, "train") for i in range(1, 11)] + [(11, 100, "test")]
    df = spark.createDataFrame(rows, "post_id long, engagement long, split string")
    got = {r["post_id"]: (r["cutoff"], r["is_popular"]) for r in features.popularity_label(df, quantile=0.9).collect()}
    assert got[10] == (pytest.approx(9.1), 1) and got[9] == (pytest.approx(9.1), 0)


def test_grouped_statistics_equal_per_group_filters(spark):
    rows = [(i, i % 3, v, c) for i, (v, c) in enumerate(zip(LIKES * 3, COMMENTS * 3))]
    df = spark.createDataFrame(rows, "post_id long, g long, likes long, comments long")
    dist = stats.value_distribution(df, by=["g"]).collect()
    for g in (0, 1, 2):
        for metric in ("likes", "comments"):
            share = sum(r["share"] for r in dist if r["g"] == g and r["metric"] == metric)
            assert share == pytest.approx(1.0)
    wanted = ["n", "mean", "median", "mode", "stddev", "skewness"]
    grouped = {(r["g"], r["metric"]): r for r in stats.profile(df, wanted, by=["g"]).collect()}
    for g in (0, 1, 2):
        single = {r["metric"]: r for r in stats.profile(df.where(f"g = {g}"), wanted).collect()}
        for metric, r in single.items():
            for col in wanted:
                assert grouped[(g, metric)][col] == pytest.approx(r[col])


@pytest.mark.parametrize("method, df", [("paired", 0), ("student", 0), ("welch", None)])
def test_single_post_has_degrees_of_freedom_but_no_p_value(spark, method, df):
    one = spark.createDataFrame([(3, 1)], "likes long, comments long")
    row = inference.mean_difference_test(one, method=method).first()
    assert (row["df"], row["t"], row["p_value"], row["significant"]) == (df, None, None, None)
