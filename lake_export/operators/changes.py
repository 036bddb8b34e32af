"""What changed in a table between two points in time, as one row per changed id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.functions import paths as P

CHANGE_COLUMNS = ("change", "old_partition")


def row_changes(df: DataFrame, since: dt.datetime, key: str = "id", time_col: str = "updated_at", by: str = "name") -> DataFrame:
    """Ids added or changed since ``since``: their newest version, ``change`` and ``old_partition``.

    A state holds, per id, the version with the greatest time; ties go to the greatest other columns
    in order of the schema. ``change`` is 'insert' for ids that only the new state has and 'update' for those whose
    version differs; others have no row. ``old_partition`` is the directory that held the old version,
    from which a consumer removes it. One aggregation finds both states.
    """
    rest = [c for c in df.columns if c not in (key, time_col)]
    version = F.struct(time_col, *rest)
    states = df.groupBy(key).agg(F.max(version).alias("new"), F.max(F.when(F.col(time_col) < F.lit(since), version)).alias("old"))
    changed = states.where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(
        key, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.when(F.col("old").isNotNull(), P.partition_dir_name(by, F.col(f"old.{by}"))).alias("old_partition"),
        *(F.col(f"new.{c}").alias(c) for c in df.columns if c != key))
