"""The stored ids of the count stream, on a small made-up feed."""

from datetime import date, datetime, timezone

from pulsegauge.streaming import counts


def test_a_batch_opens_only_the_days_that_it_holds(spark, tmp_path):
    path = str(tmp_path)
    counts._create(spark, path)
    schema = "interaction_id long, post_id long, kind string, ingested_at timestamp"
    at = lambda day: datetime(2024, 5, day, 12, tzinfo=timezone.utc)
    batches = [
        [(1, 1, "like", at(1)), (2, 1, "comment", at(2)), (3, 1, "like", None)],
        [(1, 1, "like", at(1)), (4, 2, "like", at(1)), (4, 2, "like", at(1)), (3, 1, "like", None)],
        [(2, 1, "comment", at(2))],
    ]
    for number, rows in enumerate(batches):
        counts.count_batch(spark, spark.createDataFrame(rows, schema), number, path)
    counts.count_batch(spark, spark.createDataFrame(batches[1], schema), 1, path)  # run again after a restart

    opened = counts.counted_on(spark, path, [date(2024, 5, 1), date(2024, 6, 1)])
    assert {row.interaction_id for row in opened.collect()} == {1, 3, 4}
    assert not [name for name in opened.inputFiles() if "day=2024-05-02" in name]
    posts = spark.createDataFrame([(1,), (2,), (3,)], "post_id long")
    found = {row.post_id: (row.likes, row.comments) for row in counts.current_counts(spark, path, posts).collect()}
    assert {post: count for post, count in found.items() if any(count)} == {1: (2, 1), 2: (1, 0)}
