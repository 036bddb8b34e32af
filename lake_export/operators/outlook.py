"""Looking ahead from the upload log: failures to expect and bytes to make room for."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.functions.times import is_2xx, utc_date, utc_hour_of_day, utc_weekday
from lake_export.operators.logs import distinct_archives, distinct_attempts

CATEGORIES = ["bucket", "attempt", "mode", "placement", "hour", "weekday"]
#: Size that an archive of unknown size counts with.
USUAL_BYTES = 1_000_000
#: Digits kept of a score, so that the order in which tasks add up doesn't show.
SCORE_DIGITS = 6


def attempt_features(attempts: DataFrame, archive_log: DataFrame) -> DataFrame:
    """What is known of each upload attempt before it starts, and whether it ``failed``."""
    archives = distinct_archives(archive_log).select("archive_id", "archive_bytes", "placement")
    rows = distinct_attempts(attempts).join(archives, "archive_id", "left")
    size = F.log10((F.coalesce("archive_bytes", F.lit(USUAL_BYTES)) + 1) / USUAL_BYTES)
    return rows.select(
        "attempt_id", "started_at", "bucket", F.col("attempt").cast("string").alias("attempt"), "mode",
        F.coalesce("placement", F.lit("unknown")).alias("placement"),
        utc_hour_of_day(F.col("started_at")).cast("string").alias("hour"),
        utc_weekday(F.col("started_at")).cast("string").alias("weekday"), size.alias("size"),
        F.col("archive_bytes").isNull().cast("double").alias("no_size"),
        (~is_2xx(F.col("http_status"))).cast("double").alias("failed"))


def predict_upload_failure(attempts: DataFrame, archive_log: DataFrame, since: dt.datetime,
                           doubt: float = 10.0) -> DataFrame:
    """Chance of failing, ``p_fail``, of each attempt started at or after ``since``.

    A logistic regression learns from all earlier attempts. Without any, or when all of them
    ended alike, every attempt scores their failure rate (0.5 without any). ``doubt`` holds
    weights back as much as so many rows that speak for none, so few attempts teach little.
    """
    rows = attempt_features(attempts, archive_log)
    past, later = rows.where(F.col("started_at") < F.lit(since)), rows.where(F.col("started_at") >= F.lit(since))
    rate, n = past.agg(F.avg("failed"), F.count("*")).first()
    if rate in (None, 0.0, 1.0):
        return later.select("attempt_id", F.lit(0.5 if rate is None else rate).alias("p_fail"))
    numbers = [f"{c}_number" for c in CATEGORIES]
    flags = [f"{c}_flags" for c in CATEGORIES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, "size", "no_size"], outputCol="features"),
        LogisticRegression(labelCol="failed", regParam=doubt / n, standardization=False),
    ]).fit(past)
    chance = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return model.transform(later).select("attempt_id", chance.alias("p_fail"))


def forecast_daily_bytes(attempts: DataFrame, days: int = 14, history: int = 56) -> DataFrame:
    """Bytes that each bucket is to expect on each of the ``days`` after the log's last day.

    The forecast is the bucket's mean on that weekday over the last ``history`` days (whole
    weeks; days without uploads count as 0). ``high_bytes`` adds two standard deviations, for
    capacity that should last. The last day itself is left out, as its log may be incomplete.
    """
    if history % 7:
        raise ValueError("history must be whole weeks")
    day = utc_date(F.col("finished_at"))
    daily = (distinct_attempts(attempts).groupBy("bucket", day.alias("day"))
             .agg(F.sum(F.when(is_2xx(F.col("http_status")), F.col("bytes_sent")).otherwise(0)).alias("bytes")))
    last = daily.agg(F.max("day")).first()[0]
    first = F.date_sub(F.lit(last), history)
    weekday = F.weekday("day").alias("weekday")
    weeks = history // 7
    total, squares = F.sum(F.col("bytes").cast("double")), F.sum(F.col("bytes").cast("double") ** 2)
    usual = (daily.where((F.col("day") >= first) & (F.col("day") < F.lit(last))).groupBy("bucket", weekday)
             .agg((total / weeks).alias("mean"), (squares / weeks).alias("square")))
    ahead = daily.select("bucket").distinct().select(
        "bucket", F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), days))).alias("day"))
    mean = F.coalesce("mean", F.lit(0.0))
    spread = F.sqrt(F.greatest(F.coalesce("square", F.lit(0.0)) - mean * mean, F.lit(0.0)))
    return ahead.select("bucket", "day", weekday).join(usual, ["bucket", "weekday"], "left").select(
        "bucket", "day", F.round(mean).cast("long").alias("forecast_bytes"),
        F.round(mean + 2 * spread).cast("long").alias("high_bytes"))
