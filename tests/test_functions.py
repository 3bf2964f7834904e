import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.columns import utc_date, utc_midnight, utc_text


def test_utc_helpers_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            instant = dt.datetime(2025, 3, 1, 23, 30, 5, 123456, tzinfo=dt.timezone.utc)
            df = spark.createDataFrame([(instant, dt.date(2025, 3, 2))], "ts timestamp, d date")
            row = df.select(
                utc_date("ts").alias("day"),
                utc_text("ts").alias("text"),
                F.unix_seconds(utc_midnight("d")).alias("midnight"),
            ).first()
            assert row["day"] == dt.date(2025, 3, 1), zone
            assert row["text"] == "2025-03-01 23:30:05.123456", zone
            assert row["midnight"] == int(dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc).timestamp()), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
