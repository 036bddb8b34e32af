"""Scores of upload attempts and forecasts of daily bytes, on days the models did not see."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lake_export.operators.outlook import attempt_features, forecast_daily_bytes, predict_upload_failure
from lake_export.plans import deliveries as Q
from lake_export.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scores_beat_the_plain_rate(spark, sf_small, which):
    data_dir = os.path.join(os.path.dirname(sf_small), which)
    rows = attempt_features(read_table(spark, data_dir, "upload_attempts"), read_table(spark, data_dir, "archive_log"))
    late = F.col("started_at") >= F.lit(Q.SCORED_SINCE)
    rate = rows.where(~late).agg(F.avg("failed")).first()[0]
    scores = Q.predict_upload_failure(spark, data_dir).cache()
    scored = rows.where(late).join(scores, "attempt_id")
    assert scored.count() == rows.where(late).count() == scores.count()
    got, plain, low, high = scored.agg(F.avg((F.col("p_fail") - F.col("failed")) ** 2), F.avg((rate - F.col("failed")) ** 2),
                                       F.min("p_fail"), F.max("p_fail")).first()
    assert 0 <= low <= high <= 1
    if which != "odd":
        assert got <= plain + 0.001


def test_scores_without_a_past(spark, sf_small):
    attempts, archives = (read_table(spark, sf_small, t) for t in ("upload_attempts", "archive_log"))
    scores = predict_upload_failure(attempts, archives, dt.datetime(2000, 1, 1))
    assert {r.p_fail for r in scores.collect()} == {0.5}


def test_forecast_repeats_the_week(spark):
    day = F.date_add(F.lit("2026-01-05").cast("date"), F.col("id").cast("int"))
    log = spark.range(57).select(
        F.col("id").alias("attempt_id"), F.lit("b").alias("bucket"), F.lit(200).alias("http_status"),
        day.cast("timestamp").alias("finished_at"), (F.weekday(day) * 100).cast("long").alias("bytes_sent"))
    log = log.where(F.weekday("finished_at") != 3)
    log = log.unionByName(log.limit(5))
    found = forecast_daily_bytes(log, days=7).orderBy("day").collect()
    assert [str(found[0].day), str(found[-1].day)] == ["2026-03-03", "2026-03-09"]
    assert [r.forecast_bytes for r in found] == [0 if r.day.weekday() == 3 else r.day.weekday() * 100 for r in found]
    assert all(r.high_bytes == r.forecast_bytes for r in found)
    assert forecast_daily_bytes(log.limit(0)).count() == 0
