"""Surge alerts do not depend on how reactions arrive, also after a restart."""

import datetime as dt
import random

from pulsegauge.sources.schemas import INTERACTIONS_SCHEMA
from pulsegauge.streaming import surges

START = dt.datetime(2025, 5, 1, 22)  # reactions go on past midnight


def expected_surges(rows):
    """For each post the first time at which the hour up to it holds 20 different reactions."""
    found = {}
    for post in {row[1] for row in rows}:
        times = sorted({(row[3], row[0]) for row in rows if row[1] == post})
        for at, _ in times:
            if sum(at - dt.timedelta(hours=1) < other <= at for other, _ in times) >= 20:
                found[post] = at
                break
    return found


def test_only_the_first_reactions_of_an_hour_are_kept(spark):
    hour = surges.HOUR
    # Made-up reactions: post 1 draws 500 in one hour, each delivered twice, and 3 in the next; post 2 draws 5 before 1970.
    rows = [(1, number, 7 * hour + number) for number in range(500)] * 2 + [(1, 500 + number, 8 * hour) for number in range(3)]
    rows += [(2, 600 + number, -number - 1) for number in range(5)]
    kept = surges.first_of_each_hour(spark.createDataFrame(rows, surges.REACTION_SCHEMA))
    assert sorted(row.interaction_id for row in kept.collect()) == [*range(20), *range(500, 503), *range(600, 605)]
    assert [(row.post_id, row.surge_at.microsecond) for row in surges.first_surges(kept).collect()] == [(1, 19)]


def test_late_rows_copies_and_restarts(spark, tmp_path):
    pick = random.Random(7)
    # Made-up reactions: posts with steady ones, bursts around full hours, and many at the same moment.
    rows = []
    for post in range(8):
        for _ in range(150 if post else 600):
            seconds = pick.choice([pick.randint(0, 40_000), pick.randint(3_000, 4_500), 7_200, pick.randint(20_000, 20_000 + 600 * post)])
            rows.append((len(rows), post, 1, START + dt.timedelta(seconds=seconds), "like", None, START))
    rows = [row for row in rows if row[1] < 6 or row[0] % 9 == 0]  # the last two posts have few
    arrived = rows + pick.sample(rows, 300)
    pick.shuffle(arrived)
    feed, posts = tmp_path / "feed", spark.createDataFrame([(post,) for post in range(7)], "post_id long")
    half = len(arrived) // 2
    for begin, end in ((0, half), (half, len(arrived))):
        for number in range(3):
            part = spark.createDataFrame(arrived[begin + number : end : 3], INTERACTIONS_SCHEMA)
            part.coalesce(1).write.mode("append").parquet(str(feed))
        query = surges.start_surge_alerts(spark, str(feed), str(tmp_path / "surges"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        query.awaitTermination()
        alerts = {r.post_id: r.surge_at for r in surges.current_surges(spark, str(tmp_path / "surges"), posts).collect()}
        assert alerts == {post: at for post, at in expected_surges(arrived[:end]).items() if post < 7}
    assert len(alerts) >= 5
