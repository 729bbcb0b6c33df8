"""Column helpers: kind normalisation, country keys and UTC calendar keys."""

import datetime as dt

from pulsegauge.functions.columns import country_key, normalized_kind, utc_date, utc_month


def test_normalized_kind_and_country(spark):
    rows = [(" Like\t",), ("COMMENT\n",), ("share",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "k string")
    assert [r[0] for r in df.select(normalized_kind(df.k)).collect()] == ["like", "comment", "share", None, ""]
    codes = spark.createDataFrame([("de ",), ("DE",), (" ",), (None,), ("fr",)], "c string")
    assert [r[0] for r in codes.select(country_key(codes.c)).collect()] == ["DE", "DE", None, None, "FR"]


def test_utc_keys_do_not_follow_the_session_zone(spark):
    instant = dt.datetime(2025, 3, 1, 2, 0, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        row = df.select(utc_month(df.ts).alias("m"), utc_date(df.ts).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["m"] == "2025-03"
    assert row["d"] == dt.date(2025, 3, 1)
