"""The history of each key as periods of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _beside(rows: DataFrame, key: str, time_col: str, what: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``what`` of the row before (or after) each row of its key, null where there is none.

    Rows are put in order within months; only one row a month is compared across them, so a
    key with very many rows is spread over tasks.
    """
    rows = rows.withColumn("_month", F.date_trunc("month", time_col)).withColumn("_own", F.struct(time_col, what.alias("what")))
    look, edge = (F.lead, F.min) if after else (F.lag, F.max)
    months = rows.groupBy(key, "_month").agg(edge("_own").alias("_edge"))
    across = months.select(key, "_month", look("_edge").over(Window.partitionBy(key).orderBy("_month")).alias("_across"))
    within = rows.withColumn("_within", look("_own").over(Window.partitionBy(key, "_month").orderBy(time_col)))
    found = within.join(across, [key, "_month"]).withColumn(name, F.coalesce("_within", "_across")["what"])
    return found.drop("_month", "_own", "_within", "_across")


def validity_periods(df: DataFrame, key: str = "id", time_col: str = "updated_at",
                     values: tuple[str, ...] = ("name", "age", "city", "bio")) -> DataFrame:
    """From when to when each key had which ``values``.

    Rows with equal key and time are one version, the greatest ``values`` tuple (nulls smallest).
    Neighbouring versions with equal values, nulls included, form one period. Returns ``key``,
    valid_from, valid_to (the start of the next period, null for the last) and ``values``; other
    columns are left out. Repeated rows and row order don't matter. Key and time must not be null.
    """
    versions = df.groupBy(key, time_col).agg(F.max(F.struct(*values)).alias("_values"))
    before = _beside(versions, key, time_col, F.col("_values"), "_before")
    starts = before.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values"))).drop("_before")
    periods = _beside(starts, key, time_col, F.col(time_col), "valid_to", after=True)
    return periods.select(key, F.col(time_col).alias("valid_from"), "valid_to", *[F.col("_values")[v].alias(v) for v in values])
