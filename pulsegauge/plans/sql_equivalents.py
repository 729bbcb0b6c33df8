"""Plain-SQL statements of what the jobs return, for cross-checking with DuckDB.

Each constant is one query over views named ``posts``, ``interactions`` and
``accounts``, written directly from the definitions (correlated subqueries and
self-joins where that is the clearest statement), not for speed.  Tests run
them in DuckDB and compare with the Spark jobs of the same name.
"""

# White space removed around kinds and countries: space, tab, LF, CR, FF, VT.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

# Distinct posts, counted reactions (distinct id, normalised like/comment, known post)
# and per-post counts with zeros.
_BASE = f"""
WITH p AS (SELECT DISTINCT post_id, user_id, created_at, content, ingested_at FROM posts),
r AS (
  SELECT DISTINCT i.interaction_id, i.post_id, i.user_id, i.ts, i.ingested_at,
         lower(trim(i.kind, {_WS})) AS k
  FROM interactions i
  WHERE i.post_id IN (SELECT post_id FROM p)
    AND lower(trim(i.kind, {_WS})) IN ('like', 'comment')
),
e AS (
  SELECT p.post_id, p.user_id, p.created_at,
         CAST(count(r.k) FILTER (WHERE r.k = 'like') AS BIGINT) AS likes,
         CAST(count(r.k) FILTER (WHERE r.k = 'comment') AS BIGINT) AS comments
  FROM p LEFT JOIN r ON r.post_id = p.post_id
  GROUP BY p.post_id, p.user_id, p.created_at
),
m AS (
  SELECT post_id, user_id, created_at, 'likes' AS metric, likes AS v FROM e
  UNION ALL
  SELECT post_id, user_id, created_at, 'comments' AS metric, comments AS v FROM e
)"""

_MODE = """
freq AS (SELECT metric, v, count(*) AS c FROM m GROUP BY metric, v),
best AS (
  SELECT metric, v AS mode, c AS frequency,
         row_number() OVER (PARTITION BY metric ORDER BY c DESC, v ASC) AS rk
  FROM freq
)"""

POST_ENGAGEMENT_SQL = _BASE + """
SELECT post_id, likes, comments, likes + comments AS engagement FROM e"""

ENGAGEMENT_SUMMARY_SQL = _BASE + "," + _MODE + """
SELECT m.metric, avg(v) AS mean, quantile_cont(v, 0.5) AS median, any_value(b.mode) AS mode,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, stddev_samp(v) AS stddev
FROM m JOIN best b ON b.metric = m.metric AND b.rk = 1
GROUP BY m.metric"""

VALUE_DISTRIBUTION_SQL = _BASE + """
SELECT metric, v AS value, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY metric) AS share
FROM m GROUP BY metric, v"""

METRIC_MEAN_SQL = _BASE + """
SELECT metric, count(*) AS n, avg(v) AS mean FROM m GROUP BY metric"""

METRIC_MEDIAN_SQL = _BASE + """
SELECT metric, quantile_cont(v, 0.5) AS median FROM m GROUP BY metric"""

METRIC_MODE_SQL = _BASE + "," + _MODE + """
SELECT metric, mode, frequency FROM best WHERE rk = 1"""

METRIC_QUARTILES_SQL = _BASE + """
SELECT metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
FROM m GROUP BY metric"""

METRIC_IQR_SQL = _BASE + """
SELECT metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM m GROUP BY metric"""

METRIC_STDDEV_SAMPLE_SQL = _BASE + """
SELECT metric, count(*) AS n, stddev_samp(v) AS stddev FROM m GROUP BY metric"""

METRIC_STDDEV_POPULATION_SQL = _BASE + """
SELECT metric, count(*) AS n, stddev_pop(v) AS stddev FROM m GROUP BY metric"""

METRIC_RANGE_SQL = _BASE + """
SELECT metric, min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS value_range
FROM m GROUP BY metric"""

# Population skewness g1 = m3 / m2^1.5 from central moments over n.
_G1 = """
mom AS (
  SELECT m.metric, {keys}
         avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3
  FROM m JOIN (SELECT metric, {keys} avg(v) AS mu FROM m GROUP BY ALL) a USING (metric{using})
  GROUP BY ALL
)"""

METRIC_SKEWNESS_SQL = _BASE + "," + _G1.format(keys="", using="") + """
SELECT metric, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness FROM mom"""

COMPARE_DISTRIBUTIONS_SQL = _BASE + "," + _G1.format(keys="", using="") + """,
s AS (
  SELECT metric, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, stddev_samp(v) AS sd,
         max(v) - min(v) AS rng
  FROM m GROUP BY metric
),
w AS (
  SELECT s.*, CASE WHEN mom.m2 > 0 THEN mom.m3 / power(mom.m2, 1.5) END AS sk
  FROM s JOIN mom USING (metric)
)
SELECT l.iqr AS likes_iqr, c.iqr AS comments_iqr, l.sd AS likes_stddev, c.sd AS comments_stddev,
       l.rng AS likes_range, c.rng AS comments_range, l.sk AS likes_skewness, c.sk AS comments_skewness,
       CASE WHEN l.sd IS NULL OR c.sd IS NULL THEN NULL WHEN l.sd > c.sd THEN 'likes'
            WHEN l.sd < c.sd THEN 'comments' ELSE 'equal' END AS wider,
       CASE WHEN l.sk IS NULL OR c.sk IS NULL THEN NULL WHEN abs(l.sk) < abs(c.sk) THEN 'likes'
            WHEN abs(l.sk) > abs(c.sk) THEN 'comments' ELSE 'equal' END AS more_symmetric
FROM w l, w c WHERE l.metric = 'likes' AND c.metric = 'comments'"""

_FENCES = """
f AS (
  SELECT metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM m GROUP BY metric
)"""

OUTLIER_FENCES_SQL = _BASE + "," + _FENCES + """
SELECT metric, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM f"""

IQR_OUTLIERS_SQL = _BASE + "," + _FENCES + """
SELECT m.metric, m.post_id, m.v AS value,
       CASE WHEN m.v < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side,
       f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM m JOIN f USING (metric)
WHERE m.v < f.q1 - 1.5 * (f.q3 - f.q1) OR m.v > f.q3 + 1.5 * (f.q3 - f.q1)"""

THRESHOLD_OUTLIERS_SQL = _BASE + """
SELECT post_id, likes, comments FROM e WHERE likes >= 4"""

LIKES_COMMENTS_CORRELATION_SQL = _BASE + """
SELECT count(*) AS n,
       CASE WHEN stddev_samp(likes) > 0 AND stddev_samp(comments) > 0
            THEN covar_samp(likes, comments) / (stddev_samp(likes) * stddev_samp(comments)) END AS r
FROM e"""

_COUNTRY = f"""
ec AS (
  SELECT e.*, CASE WHEN upper(trim(a.country, {_WS})) <> '' THEN upper(trim(a.country, {_WS})) END AS country
  FROM e LEFT JOIN accounts a ON a.user_id = e.user_id
),
mc AS (
  SELECT country, 'likes' AS metric, likes AS v FROM ec
  UNION ALL SELECT country, 'comments', comments FROM ec
)"""

ENGAGEMENT_STATS_BY_COUNTRY_SQL = _BASE + "," + _COUNTRY + """,
mu AS (SELECT country, metric, avg(v) AS mu FROM mc GROUP BY ALL),
mo AS (
  SELECT mc.country, mc.metric, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3
  FROM mc JOIN mu ON mu.country IS NOT DISTINCT FROM mc.country AND mu.metric = mc.metric
  GROUP BY ALL
)
SELECT mc.country, mc.metric, count(*) AS n_posts, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, stddev_samp(v) AS stddev,
       any_value(CASE WHEN mo.m2 > 0 THEN mo.m3 / power(mo.m2, 1.5) END) AS skewness,
       min(v) AS min_value, max(v) AS max_value
FROM mc JOIN mo ON mo.country IS NOT DISTINCT FROM mc.country AND mo.metric = mc.metric
GROUP BY mc.country, mc.metric"""

_MONTH = """
mm AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, metric, v, post_id FROM m)"""

ENGAGEMENT_STATS_BY_MONTH_SQL = _BASE + "," + _MONTH + """,
fr AS (SELECT month, metric, v, count(*) AS c FROM mm GROUP BY ALL),
md AS (
  SELECT month, metric, v AS mode,
         row_number() OVER (PARTITION BY month, metric ORDER BY c DESC, v ASC) AS rk
  FROM fr
)
SELECT mm.month, mm.metric, count(*) AS n_posts, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, any_value(md.mode) AS mode,
       stddev_samp(v) AS stddev, max(v) AS max_value
FROM mm JOIN md ON md.month = mm.month AND md.metric = mm.metric AND md.rk = 1
GROUP BY mm.month, mm.metric"""

ENGAGEMENT_STATS_BY_VERIFIED_SQL = _BASE + """,
g AS (
  SELECT m.*, CASE WHEN a.user_id IS NULL THEN 'no_account' WHEN a.is_verified THEN 'verified'
                   ELSE 'unverified' END AS author_group
  FROM m LEFT JOIN accounts a ON a.user_id = m.user_id
)
SELECT author_group, metric, count(*) AS n_posts, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS stddev, count(*) FILTER (WHERE v >= 4) / count(*) AS share_at_least_4
FROM g GROUP BY author_group, metric"""

IQR_OUTLIERS_BY_MONTH_SQL = _BASE + "," + _MONTH + """,
fm AS (
  SELECT month, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM mm WHERE metric = 'likes' GROUP BY month
)
SELECT mm.month, mm.post_id, mm.v AS likes,
       CASE WHEN mm.v < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM mm JOIN fm USING (month)
WHERE mm.metric = 'likes' AND (mm.v < q1 - 1.5 * (q3 - q1) OR mm.v > q3 + 1.5 * (q3 - q1))"""

AUTHOR_ENGAGEMENT_SUMMARY_SQL = _BASE + """
SELECT user_id, count(*) AS posts, sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments,
       sum(likes + comments) / count(*) AS mean_engagement, max(likes + comments) AS max_engagement,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at
FROM e GROUP BY user_id"""

AUTHOR_AUDIENCE_LOYALTY_SQL = _BASE + """,
g AS (
  SELECT p.user_id AS author, r.user_id AS actor, count(DISTINCT r.post_id) AS posts
  FROM r JOIN p ON p.post_id = r.post_id WHERE r.user_id <> p.user_id GROUP BY ALL
)
SELECT a.user_id, count(g.actor) AS engagers, count(g.actor) FILTER (WHERE g.posts > 1) AS returning_engagers,
       count(back.actor) AS mutual_engagers
FROM (SELECT DISTINCT user_id FROM p) a
LEFT JOIN g ON g.author = a.user_id
LEFT JOIN g back ON back.author = g.actor AND back.actor = g.author
GROUP BY a.user_id"""

TOP_ENGAGED_POSTS_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY likes + comments DESC, likes DESC, post_id) AS INTEGER) AS rank,
       post_id, user_id, likes, comments, likes + comments AS engagement
FROM e ORDER BY rank LIMIT 100"""

DISTINCT_ENGAGERS_PER_POST_SQL = _BASE + """
SELECT p.post_id,
       count(DISTINCT r.user_id) AS engagers,
       count(DISTINCT r.user_id) FILTER (WHERE r.k = 'like') AS likers,
       count(DISTINCT r.user_id) FILTER (WHERE r.k = 'comment') AS commenters
FROM p LEFT JOIN r ON r.post_id = p.post_id
GROUP BY p.post_id"""

CONTENT_LENGTH_SQL = """
SELECT DISTINCT post_id, CAST(coalesce(length(content), 0) AS INTEGER) AS content_length FROM posts"""

_SPLIT = """
sp AS (
  SELECT post_id,
         CAST(CAST(('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT post_id FROM posts)
)"""

TRAIN_TEST_SPLIT_SQL = "WITH" + _SPLIT + """
SELECT post_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM sp"""

_LABEL = "," + _SPLIT + """,
lab AS (
  SELECT e.post_id, e.likes + e.comments AS engagement,
         CASE WHEN sp.bucket < 80 THEN 'train' ELSE 'test' END AS split
  FROM e JOIN sp USING (post_id)
),
cut AS (SELECT quantile_cont(engagement, 0.5) AS cutoff FROM lab WHERE split = 'train')"""

POPULARITY_LABEL_MEDIAN_SQL = _BASE + _LABEL + """
SELECT post_id, engagement, split, cutoff, CAST(engagement > cutoff AS INTEGER) AS is_popular
FROM lab, cut"""

POPULARITY_LABEL_THRESHOLD_SQL = _BASE + """
SELECT post_id, likes + comments AS engagement, CAST(likes + comments > 10 AS INTEGER) AS is_popular FROM e"""

# Prior engagement written as a direct inequality join per author.
_PRIOR_RECEIVED = """,
ap AS (
  SELECT r.ts, a.user_id FROM r JOIN p a ON a.post_id = r.post_id WHERE r.ts IS NOT NULL
),
pr AS (
  SELECT p.post_id, p.user_id, p.created_at,
         (SELECT count(*) FROM p q WHERE q.user_id = p.user_id AND q.created_at < p.created_at) AS earlier_posts,
         (SELECT count(*) FROM ap WHERE ap.user_id = p.user_id AND ap.ts < p.created_at) AS earlier_interactions
  FROM p
)"""

PRIOR_ENGAGEMENT_RECEIVED_SQL = _BASE + _PRIOR_RECEIVED + """
SELECT post_id, user_id, created_at, earlier_posts, earlier_interactions,
       CASE WHEN earlier_posts > 0 THEN earlier_interactions / earlier_posts ELSE 0.0 END AS prior_engagement
FROM pr"""

PRIOR_ENGAGEMENT_GIVEN_SQL = _BASE + """,
pg AS (
  SELECT p.post_id,
         (SELECT count(*) FROM p q WHERE q.user_id = p.user_id AND q.created_at < p.created_at) AS earlier_posts,
         (SELECT count(*) FROM r WHERE r.user_id = p.user_id AND r.ts < p.created_at) AS earlier_interactions
  FROM p
)
SELECT post_id, earlier_posts, earlier_interactions,
       CASE WHEN earlier_posts > 0 THEN earlier_interactions / earlier_posts ELSE 0.0 END AS prior_engagement
FROM pg"""

FEATURE_TABLE_SQL = _BASE + _PRIOR_RECEIVED + _LABEL + """
SELECT lab.post_id, CAST(coalesce(length(p.content), 0) AS INTEGER) AS content_length,
       CASE WHEN pr.earlier_posts > 0 THEN pr.earlier_interactions / pr.earlier_posts ELSE 0.0 END
         AS prior_engagement,
       lab.engagement, lab.split, CAST(lab.engagement > cut.cutoff AS INTEGER) AS is_popular
FROM lab JOIN p USING (post_id) JOIN pr USING (post_id), cut"""

LABEL_BALANCE_SQL = _BASE + _LABEL + """
SELECT split, count(*) AS posts, count(*) FILTER (WHERE engagement > cutoff) AS popular,
       count(*) FILTER (WHERE engagement > cutoff) / count(*) AS popular_share
FROM lab, cut GROUP BY split"""

DUPLICATE_DELIVERIES_REPORT_SQL = """
SELECT 'posts' AS table_name, sum(c)::BIGINT AS raw_rows, count(*) AS distinct_ids,
       sum(c)::BIGINT - count(*) AS repeated_rows, max(c) AS max_copies
FROM (SELECT post_id, count(*) AS c FROM posts GROUP BY post_id)
UNION ALL
SELECT 'interactions', sum(c)::BIGINT, count(*), sum(c)::BIGINT - count(*), max(c)
FROM (SELECT interaction_id, count(*) AS c FROM interactions GROUP BY interaction_id)"""

INGESTION_LAG_PROFILE_SQL = """
WITH l AS (
  SELECT 'posts' AS table_name, (epoch_us(ingested_at) - epoch_us(created_at)) / 1e6 AS lag
  FROM (SELECT DISTINCT post_id, created_at, ingested_at FROM posts)
  UNION ALL
  SELECT 'interactions', (epoch_us(ingested_at) - epoch_us(ts)) / 1e6
  FROM (SELECT DISTINCT interaction_id, ts, ingested_at FROM interactions WHERE ts IS NOT NULL)
)
SELECT table_name, count(*) AS n, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0) AS early_rows
FROM l GROUP BY table_name"""

INTERACTIONS_BEFORE_POST_SQL = _BASE + """
SELECT r.interaction_id, r.post_id, r.ts, p.created_at,
       (epoch_us(p.created_at) - epoch_us(r.ts)) / 1e6 AS seconds_early
FROM r JOIN p USING (post_id)
WHERE r.ts IS NOT NULL AND r.ts < p.created_at"""

ENGAGEMENT_SNAPSHOT_AS_OF_SQL = f"""
WITH ps AS (SELECT DISTINCT post_id FROM posts WHERE ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'),
rs AS (
  SELECT DISTINCT interaction_id, post_id, ts, ingested_at, lower(trim(kind, {_WS})) AS k
  FROM interactions
  WHERE post_id IN (SELECT post_id FROM ps) AND lower(trim(kind, {_WS})) IN ('like', 'comment')
),
c AS (
  SELECT ps.post_id,
         count(rs.k) FILTER (WHERE rs.k = 'like' AND rs.ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00') AS likes,
         count(rs.k) FILTER (WHERE rs.k = 'comment' AND rs.ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00')
           AS comments,
         count(rs.k) FILTER (WHERE rs.ingested_at > TIMESTAMPTZ '2025-09-01 00:00:00+00'
                               AND rs.ts <= TIMESTAMPTZ '2025-09-01 00:00:00+00') AS late_after
  FROM ps LEFT JOIN rs ON rs.post_id = ps.post_id
  GROUP BY ps.post_id
)
SELECT post_id, likes, comments, likes + comments AS engagement, late_after FROM c"""

INTERACTION_QUARANTINE_SQL = f"""
WITH d AS (
  SELECT DISTINCT interaction_id, post_id, kind, ingested_at, lower(trim(kind, {_WS})) AS k FROM interactions
),
q AS (
  SELECT interaction_id, post_id, kind AS raw_kind, ingested_at,
         CASE WHEN post_id IS NULL THEN 'missing_post'
              WHEN post_id NOT IN (SELECT post_id FROM posts) THEN 'unknown_post'
              WHEN k IS NULL OR k = '' THEN 'missing_kind' END AS reason
  FROM d WHERE k IS NULL OR k IN ('', 'like', 'comment')
)
SELECT interaction_id, post_id, raw_kind, reason, ingested_at FROM q WHERE reason IS NOT NULL"""

INGEST_POSTS_SQL = """
SELECT DISTINCT post_id, user_id, created_at, content, CAST(coalesce(length(content), 0) AS INTEGER) AS content_length,
       ingested_at
FROM posts"""

INGEST_INTERACTIONS_SQL = f"""
SELECT DISTINCT interaction_id, post_id, user_id, ts, lower(trim(kind, {_WS})) AS kind, comment_text, ingested_at
FROM interactions
WHERE post_id IN (SELECT post_id FROM posts) AND lower(trim(kind, {_WS})) IN ('like', 'comment')"""

ENGAGEMENT_INCREMENTAL_MERGE_SQL = _BASE + """
SELECT e.post_id, e.likes, e.comments, e.likes + e.comments AS engagement, l.last_ingested_at
FROM e LEFT JOIN (SELECT post_id, max(ingested_at) AS last_ingested_at FROM r GROUP BY post_id) l USING (post_id)"""

ENGAGEMENT_STREAM_SQL = _BASE + """
SELECT post_id, likes, comments, likes + comments AS engagement FROM e WHERE likes + comments > 0"""

LIKE_THRESHOLD_ALERTS_STREAM_SQL = _BASE + """,
ranked AS (
  SELECT post_id, interaction_id, ingested_at,
         row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, interaction_id) AS n
  FROM r WHERE k = 'like'
)
SELECT post_id, ingested_at AS alert_at, interaction_id AS fourth_like_id FROM ranked WHERE n = 4"""

# Two-sided Student t tail by Simpson's rule: with t = sqrt(df) * tan(theta),
# P(|T| >= |t|) = 2 * G((df+1)/2) / (sqrt(pi) * G(df/2)) * integral of cos(theta)^(df-1)
# from atan(|t| / sqrt(df)) to pi/2.  ``{src}`` must have columns ``_key, _t, _df``.
_T_TAIL = """
grid AS (SELECT range AS k FROM range(0, 20001)),
tail AS (
  SELECT s._key,
         2 * exp(lgamma((s._df + 1) / 2) - lgamma(s._df / 2)) / sqrt(pi())
           * ((pi() / 2 - atan(abs(s._t) / sqrt(s._df))) / 20000) / 3
           * sum(CASE WHEN g.k = 0 OR g.k = 20000 THEN 1 WHEN g.k % 2 = 1 THEN 4 ELSE 2 END
                 * power(greatest(cos(atan(abs(s._t) / sqrt(s._df))
                                      + g.k * (pi() / 2 - atan(abs(s._t) / sqrt(s._df))) / 20000), 0),
                         s._df - 1)) AS p
  FROM {src} s, grid g
  WHERE s._t IS NOT NULL AND s._df > 0
  GROUP BY s._key, s._t, s._df
)"""

_MOMENTS = """,
mo AS (
  SELECT count(*) AS n, avg(likes) AS mx, avg(comments) AS my, var_samp(likes) AS vx, var_samp(comments) AS vy,
         covar_samp(likes, comments) AS cxy, avg(likes - comments) AS md, var_samp(likes - comments) AS vd
  FROM e
),
pr AS (
  SELECT n, CASE WHEN vx > 0 AND vy > 0 THEN cxy / (sqrt(vx) * sqrt(vy)) END AS r0 FROM mo
),
pe AS (
  SELECT n, CASE WHEN abs(r0) >= 1 - 1e-12 THEN sign(r0) ELSE r0 END AS r FROM pr
),
tests AS (
  SELECT 'pearson' AS _key, n,
         CASE WHEN n >= 3 THEN r END AS estimate,
         CASE WHEN n >= 3 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS _t,
         CAST(n - 2 AS DOUBLE) AS _df,
         n >= 3 AND abs(r) >= 1 AS exact_one
  FROM pe
  UNION ALL
  SELECT 'paired', n, CASE WHEN n >= 2 AND vd > 0 THEN md END,
         CASE WHEN n >= 2 AND vd > 0 THEN md / sqrt(vd / n) END,
         CASE WHEN n >= 2 THEN n - 1.0 END, false
  FROM mo
  UNION ALL
  SELECT 'student', n, CASE WHEN n >= 2 AND (vx + vy) > 0 THEN mx - my END,
         CASE WHEN n >= 2 AND (vx + vy) > 0 THEN (mx - my) / sqrt((vx + vy) / 2 * (2.0 / n)) END,
         CASE WHEN n >= 2 THEN 2.0 * n - 2 END, false
  FROM mo
  UNION ALL
  SELECT 'welch', n, CASE WHEN n >= 2 AND (vx + vy) > 0 THEN mx - my END,
         CASE WHEN n >= 2 AND (vx + vy) > 0 THEN (mx - my) / sqrt(vx / n + vy / n) END,
         CASE WHEN n >= 2 AND (vx + vy) > 0
              THEN power(vx / n + vy / n, 2) / (power(vx / n, 2) / (n - 1) + power(vy / n, 2) / (n - 1)) END,
         false
  FROM mo
),""" + _T_TAIL.format(src="tests") + """,
res AS (
  SELECT tests.*, CASE WHEN exact_one THEN 0.0 ELSE least(tail.p, 1.0) END AS p_value
  FROM tests LEFT JOIN tail USING (_key)
)"""

LIKES_COMMENTS_TEST_REPORT_SQL = _BASE + _MOMENTS + """
SELECT _key AS test, n, estimate, _t AS statistic, _df AS df, p_value, p_value < 0.05 AS significant FROM res"""

CORRELATION_TEST_SQL = _BASE + _MOMENTS + """
SELECT res.n, pe.r, _t AS t, CAST(res.n - 2 AS BIGINT) AS df, p_value, p_value < 0.05 AS significant
FROM res, pe WHERE _key = 'pearson'"""

PAIRED_MEAN_DIFFERENCE_TEST_SQL = _BASE + _MOMENTS + """
SELECT res.n, mo.md AS mean_difference, _t AS t, _df AS df, p_value, p_value < 0.05 AS significant
FROM res, mo WHERE _key = 'paired'"""

STUDENT_MEAN_DIFFERENCE_TEST_SQL = _BASE + _MOMENTS + """
SELECT res.n, mo.mx - mo.my AS mean_difference, _t AS t, _df AS df, p_value, p_value < 0.05 AS significant
FROM res, mo WHERE _key = 'student'"""

WELCH_MEAN_DIFFERENCE_TEST_SQL = _BASE + _MOMENTS + """
SELECT res.n, mo.mx - mo.my AS mean_difference, _t AS t, _df AS df, p_value, p_value < 0.05 AS significant
FROM res, mo WHERE _key = 'welch'"""

CORRELATION_TEST_BY_COUNTRY_SQL = _BASE + "," + _COUNTRY + """,
cm AS (
  SELECT country, count(*) AS n,
         CASE WHEN var_samp(likes) > 0 AND var_samp(comments) > 0
              THEN covar_samp(likes, comments) / (stddev_samp(likes) * stddev_samp(comments)) END AS r0
  FROM ec GROUP BY country
),
cr AS (
  SELECT coalesce(country, '') || CASE WHEN country IS NULL THEN '#null' ELSE '' END AS _key, country, n,
         CASE WHEN abs(r0) >= 1 - 1e-12 THEN sign(r0) ELSE r0 END AS r
  FROM cm
),
ct AS (
  SELECT _key, country, n, r,
         CASE WHEN n >= 3 AND r IS NOT NULL AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS _t,
         CAST(n - 2 AS DOUBLE) AS _df,
         n >= 3 AND r IS NOT NULL AND abs(r) >= 1 AS exact_one
  FROM cr
),""" + _T_TAIL.format(src="ct") + """
SELECT country, n, r, _t AS t, CAST(n - 2 AS BIGINT) AS df,
       CASE WHEN exact_one THEN 0.0 ELSE least(tail.p, 1.0) END AS p_value,
       CASE WHEN exact_one THEN 0.0 ELSE least(tail.p, 1.0) END < 0.05 AS significant
FROM ct LEFT JOIN tail USING (_key)"""

ENGAGEMENT_PROFILE_REPORT_SQL = _BASE + "," + _MODE + "," + _G1.format(keys="", using="") + """,
s AS (
  SELECT metric, count(*) AS n_posts, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, stddev_samp(v) AS stddev,
         min(v) AS min_value, max(v) AS max_value, count(*) FILTER (WHERE v >= 4) AS at_least_4
  FROM m GROUP BY metric
),
f AS (
  SELECT s.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM s
),
o AS (
  SELECT m.metric, count(*) FILTER (WHERE m.v < f.lower_fence OR m.v > f.upper_fence) AS iqr_outliers
  FROM m JOIN f USING (metric) GROUP BY m.metric
)
SELECT f.metric, f.n_posts, f.mean, f.median, b.mode, f.q1, f.q3, f.q3 - f.q1 AS iqr, f.stddev,
       f.min_value, f.max_value, f.max_value - f.min_value AS value_range,
       CASE WHEN mom.m2 > 0 THEN mom.m3 / power(mom.m2, 1.5) END AS skewness,
       f.lower_fence, f.upper_fence, o.iqr_outliers, f.at_least_4
FROM f
JOIN best b ON b.metric = f.metric AND b.rk = 1
JOIN mom ON mom.metric = f.metric
JOIN o ON o.metric = f.metric"""


RANK_CORRELATION_SQL = f"""{_BASE},
pairs AS (
  SELECT (a.likes - b.likes) * (a.comments - b.comments) AS both_ways, a.likes = b.likes AS same_likes, a.comments = b.comments AS same_comments
  FROM e a JOIN e b ON a.post_id < b.post_id
),
counts AS (
  SELECT count(*) FILTER (WHERE both_ways > 0) AS concordant, count(*) FILTER (WHERE both_ways < 0) AS discordant,
         count(*) FILTER (WHERE same_likes AND NOT same_comments) AS tied_likes,
         count(*) FILTER (WHERE same_comments AND NOT same_likes) AS tied_comments
  FROM pairs
),
ranked AS (
  SELECT rank() OVER (ORDER BY likes) + (count(*) OVER (PARTITION BY likes) - 1) / 2.0 AS x,
         rank() OVER (ORDER BY comments) + (count(*) OVER (PARTITION BY comments) - 1) / 2.0 AS y
  FROM e
)
SELECT (SELECT count(*) FROM e) AS n, (SELECT corr(x, y) FROM ranked) AS spearman, concordant, discordant, tied_likes, tied_comments,
       (concordant - discordant) / sqrt((concordant + discordant + tied_likes) * 1.0 * (concordant + discordant + tied_comments)) AS kendall
FROM counts"""

TIME_TO_OUTLIER_CUTOFF_SQL = f"""{_BASE},
fourth AS (
  SELECT post_id, ts FROM r WHERE k = 'like' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts) = 4
),
ending AS (SELECT greatest((SELECT max(ingested_at) FROM posts), (SELECT max(ingested_at) FROM interactions)) AS at),
hours AS (
  SELECT greatest(0, CAST(floor((epoch_us(coalesce(f.ts, ending.at)) - epoch_us(p.created_at)) / 3600000000) AS BIGINT)) AS hour, f.ts IS NOT NULL AS reached
  FROM p LEFT JOIN fourth f USING (post_id) CROSS JOIN ending
),
steps AS (
  SELECT h.hour, (SELECT count(*) FROM hours o WHERE o.hour >= h.hour) AS at_risk, count(*) AS reached
  FROM hours h WHERE h.reached GROUP BY h.hour
)
SELECT hour, at_risk, reached,
       1 - (SELECT product(1 - s.reached / s.at_risk) FROM steps s WHERE s.hour <= steps.hour) AS share_reached
FROM steps"""

AUDIENCE_OVERLAP_SQL = f"""{_BASE},
audience AS (
  SELECT DISTINCT p.user_id AS author, r.user_id AS actor FROM r JOIN p USING (post_id) WHERE r.user_id IS NOT NULL AND r.user_id <> p.user_id
),
top AS (
  SELECT author, (SELECT count(*) FROM audience a WHERE a.author = s.author) AS engagers
  FROM (SELECT DISTINCT user_id AS author FROM p) s ORDER BY engagers DESC, author LIMIT 100
),
pairs AS (
  SELECT a.author AS author_a, b.author AS author_b, a.engagers AS engagers_a, b.engagers AS engagers_b,
         (SELECT count(*) FROM audience x JOIN audience y USING (actor) WHERE x.author = a.author AND y.author = b.author) AS shared_engagers
  FROM top a JOIN top b ON a.author < b.author
)
SELECT *, shared_engagers / nullif(engagers_a + engagers_b - shared_engagers, 0) AS overlap FROM pairs"""

ENGAGEMENT_SESSIONS_SQL = f"""{_BASE},
marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS opens FROM r WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY post_id ORDER BY ts, interaction_id)
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY post_id ORDER BY ts, interaction_id) AS burst FROM marked)
SELECT post_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) FILTER (WHERE k = 'like') AS likes,
       count(*) FILTER (WHERE k = 'comment') AS comments, count(DISTINCT user_id) AS engagers
FROM numbered GROUP BY post_id, burst"""


SURGE_ALERTS_STREAM_SQL = f"""{_BASE},
counted AS (
  SELECT post_id, ts, count(*) OVER (PARTITION BY post_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS in_hour
  FROM r WHERE ts IS NOT NULL
)
SELECT post_id, min(ts) AS surge_at FROM counted WHERE in_hour >= 20 GROUP BY post_id"""


HASHTAG_ENGAGEMENT_SQL = _BASE + _LABEL + r""",
found AS (
  SELECT post_id, user_id, unnest(regexp_extract_all(content, '#([\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{M}]*)', 1)) AS tag FROM p
),
tags AS (SELECT DISTINCT post_id, user_id, nfc_normalize(lower(tag)) AS hashtag FROM found)
SELECT hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors, CAST(sum(engagement) AS BIGINT) AS engagement,
       sum(engagement) / count(*) AS mean_engagement, count(*) FILTER (WHERE engagement > cutoff) / count(*) AS popular_share
FROM tags JOIN lab USING (post_id), cut GROUP BY hashtag"""

COORDINATED_ACCOUNTS_SQL = f"""{_BASE}
SELECT a.user_id AS account_a, b.user_id AS account_b, count(DISTINCT post_id) AS posts_together
FROM r a JOIN r b USING (post_id)
WHERE a.user_id < b.user_id AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 60000000
GROUP BY a.user_id, b.user_id HAVING count(DISTINCT post_id) >= 3"""
