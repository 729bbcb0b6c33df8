"""Random small tables: operators agree with brute-force Python and obey their laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsegauge.operators import engagement, features, stats

BASE = dt.datetime(2025, 5, 1)
POST_DDL = "post_id long, user_id long, created_at timestamp, content string, ingested_at timestamp"
INTER_DDL = (
    "interaction_id long, post_id long, user_id long, ts timestamp, kind string, "
    "comment_text string, ingested_at timestamp"
)
# Raw kinds as exported, including dirty spellings and kinds that never count.
KINDS = ["like", "comment", " Like", "COMMENT\n", "share", "view", None, "  "]

minutes = st.integers(min_value=0, max_value=180)
post_rows = st.lists(st.tuples(st.integers(1, 3), minutes), min_size=1, max_size=8)
inter_rows = st.lists(
    st.tuples(st.integers(0, 9), st.integers(1, 4), st.one_of(st.none(), minutes), st.sampled_from(KINDS)),
    max_size=30,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, posts, inters, copies):
    p = [(i + 1, u, BASE + dt.timedelta(minutes=m), None, BASE) for i, (u, m) in enumerate(posts)]
    p += p[:copies]
    i = [
        (k + 100, pid, actor, None if m is None else BASE + dt.timedelta(minutes=m), kind, None, BASE)
        for k, (pid, actor, m, kind) in enumerate(inters)
    ]
    i += i[:copies]
    return p, i, spark.createDataFrame(p, POST_DDL), spark.createDataFrame(i, INTER_DDL)


def _norm(kind):
    return None if kind is None else kind.strip().lower()


def _counted(p, i):
    known = {r[0] for r in p}
    seen = {}
    for r in i:
        if r[1] in known and _norm(r[4]) in ("like", "comment"):
            seen[r[0]] = r
    return list(seen.values())


@SETTINGS
@given(posts=post_rows, inters=inter_rows, copies=st.integers(0, 3))
def test_post_engagement_matches_brute_force(spark, posts, inters, copies):
    p, i, pdf, idf = _tables(spark, posts, inters, copies)
    want = {r[0]: [0, 0] for r in p}
    counted = _counted(p, i)
    for r in counted:
        want[r[1]][0 if _norm(r[4]) == "like" else 1] += 1
    got = engagement.post_engagement(pdf.repartition(3), idf.repartition(5)).collect()
    assert {r["post_id"]: [r["likes"], r["comments"]] for r in got} == want
    assert sum(r["engagement"] for r in got) == len(counted)


@SETTINGS
@given(posts=post_rows, inters=inter_rows, copies=st.integers(0, 3), direction=st.sampled_from(["received", "given"]))
def test_prior_engagement_matches_brute_force(spark, posts, inters, copies, direction):
    p, i, pdf, idf = _tables(spark, posts, inters, copies)
    author = {r[0]: r[1] for r in p}
    counted = [r for r in _counted(p, i) if r[3] is not None]
    want = {}
    for post_id, user, created, _, _ in set(p):
        earlier = len({q[0] for q in p if q[1] == user and q[2] < created})
        if direction == "received":
            acts = sum(1 for r in counted if author[r[1]] == user and r[3] < created)
        else:
            acts = sum(1 for r in counted if r[2] == user and r[3] < created)
        want[post_id] = (earlier, acts, acts / earlier if earlier else 0.0)
    # Half-hour buckets put a timeline over several buckets, exercising both levels;
    # a hot-user threshold of 3 rows gives busy users narrower buckets of their own.
    for hot in (1_000_000, 3):
        got = features.prior_engagement(
            pdf, idf, direction, bucket_micros=30 * 60 * 1_000_000, hot_rows=hot, rows_per_bucket=2
        ).collect()
        assert {r["post_id"]: (r["earlier_posts"], r["earlier_interactions"], r["prior_engagement"]) for r in got} == want


@SETTINGS
@given(values=st.lists(st.integers(0, 12), min_size=1, max_size=25))
def test_profile_laws_and_brute_force(spark, values):
    df = spark.createDataFrame([(k, v, v % 3) for k, v in enumerate(values)], "post_id long, likes long, comments long")
    row = {r["metric"]: r for r in stats.profile(df, ["n", "q1", "median", "q3", "mode", "min_value", "max_value"]).collect()}
    likes = row["likes"]
    s = sorted(values)

    def q(f):
        h = f * (len(s) - 1)
        lo, hi = int(h // 1), min(int(h // 1) + 1, len(s) - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    assert likes["n"] == len(values)
    assert abs(likes["q1"] - q(0.25)) < 1e-9 and abs(likes["median"] - q(0.5)) < 1e-9 and abs(likes["q3"] - q(0.75)) < 1e-9
    assert likes["q1"] <= likes["median"] <= likes["q3"]
    top = max(values.count(v) for v in set(values))
    assert likes["mode"] == min(v for v in set(values) if values.count(v) == top)
    dist = [r for r in stats.value_distribution(df).collect() if r["metric"] == "likes"]
    assert sum(r["posts"] for r in dist) == len(values)


@SETTINGS
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=60),
    side_keys=st.sets(st.integers(0, 7), max_size=6),
    min_rows=st.integers(1, 20),
    rows_per_salt=st.integers(1, 10),
    how=st.sampled_from(["inner", "left", "left_semi"]),
)
def test_split_join_matches_plain_join(spark, keys, side_keys, min_rows, rows_per_salt, how):
    from pulsegauge.operators.skew import hot_keys, split_hot_join

    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "rid long, k long")
    side = spark.createDataFrame([(k, k * 10) for k in side_keys], "k long, v long")
    hot = hot_keys(big, "k", min_rows, rows_per_salt)
    split = split_hot_join(big, side, "k", how, "rid", hot).collect()
    plain = big.join(side, "k", how).collect()
    assert sorted(map(repr, split)) == sorted(map(repr, plain))
