"""Streaming jobs that keep their own state for each key.

State lies in Spark's state store below the checkpoint, so a restarted job goes on where it
stopped. Each micro-batch writes its rows to a folder of its own, which a repeated batch
replaces: every row is there exactly once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lake_export.functions import paths as P
from lake_export.functions.times import is_2xx


def append_results(rows: DataFrame, checkpoint_dir: str, result_path: str, mode: str = "append") -> None:
    """Run a streaming query over what has arrived, each batch to ``<result_path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    query = (rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def results(spark: SparkSession, result_path: str, schema: T.StructType | str) -> DataFrame:
    """What all batches wrote, with the number of the ``batch``."""
    return spark.read.schema(schema).option("basePath", result_path).parquet(f"{result_path}/batch=*")


#: Calling Python for each key costs far more than the key's few rows, so keys share calls and state. The number
#: must stay as it is for as long as a checkpoint is used.
GROUPS = 1024


def dealt(rows: DataFrame, key: str):
    """``rows`` in ``GROUPS`` groups, with all rows of a key in one."""
    return rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("_group")


FIRST_ACCEPTED = "archive_id long, notice_id long, sent_at timestamp, n_before long"


def first_accepted_notices(notifications: DataFrame) -> DataFrame:
    """One row per archive, given out once: its first accepted notice and how many came before it.

    Notices arrive in order of sent_at, equal times together. State holds the ids of an archive's
    notices until one is accepted, then only that it is settled.
    """

    def settle(_, frames, state):
        settled, waiting, notices = map(list, state.get) if state.exists else ([], [], [])
        done, seen, new, found = set(settled), {}, {}, []
        for archive, notice in zip(waiting, notices):
            seen.setdefault(archive, set()).add(notice)
        for f in frames:
            for archive, notice, *sent in zip(*(f[c].tolist() for c in ("archive_id", "notice_id", "sent_at", "accepted"))):
                if archive not in done and notice not in seen.get(archive, ()):
                    new.setdefault(archive, {}).setdefault(notice, sent)
        for archive, sent in new.items():
            accepted = [(at, notice) for notice, (at, ok) in sent.items() if ok]
            if accepted:
                at, notice = min(accepted)
                found.append((archive and int(archive), notice, at, len(seen.pop(archive, ())) + sum(other < at for other, _ in sent.values())))
                settled.append(archive)
            else:
                seen.setdefault(archive, set()).update(sent)
        if new:
            pairs = [(archive, notice) for archive, ids in seen.items() for notice in ids]
            state.update((settled, [a for a, _ in pairs], [n for _, n in pairs]))
        if found:
            yield pd.DataFrame(found, columns=["archive_id", "notice_id", "sent_at", "n_before"]).astype({"archive_id": "Int64"})

    rows = notifications.select(F.col("archive_id").cast("string"), "notice_id", "sent_at", F.coalesce(is_2xx(F.col("http_status")), F.lit(False)).alias("accepted"))
    return dealt(rows, "archive_id").applyInPandasWithState(
        settle, FIRST_ACCEPTED, "settled array<string>, waiting array<string>, notices array<long>", "append", GroupStateTimeout.NoTimeout)


KEY_OWNERS = "archive_path string, object_key string, first_archive_id long, accepted boolean"


def own_object_keys(archive_log: DataFrame, strip_prefix: str = "file:/") -> DataFrame:
    """One row per archive path when it is first logged: its object key, and whether it owns it.

    The first path to claim a key owns it for good; other paths that flatten to the same key are
    rejected. Archives arrive in order of logged_at, equal times together. State holds each key's paths, the owner first.
    """

    def claim(_, frames, state):
        keys, paths = map(list, state.get) if state.exists else ([], [])
        known, owners, new = set(paths), {}, {}
        for key, path in zip(keys, paths):
            owners.setdefault(key, path)
        for f in frames:
            for path, *logged in zip(*(f[c].tolist() for c in ("archive_path", "logged_at", "archive_id", "object_key"))):
                if path not in known and (path not in new or logged < new[path]):
                    new[path] = logged
        if new:
            found = [(path, key, first, owners.setdefault(key, path) == path) for path, (_, first, key) in sorted(new.items(), key=lambda x: x[1])]
            state.update(([*keys, *(x[1] for x in found)], [*paths, *(x[0] for x in found)]))
            yield pd.DataFrame(found, columns=["archive_path", "object_key", "first_archive_id", "accepted"])

    rows = archive_log.select("archive_path", "archive_id", "logged_at", P.object_key(F.col("archive_path"), strip_prefix).alias("object_key"))
    return dealt(rows, "object_key").applyInPandasWithState(claim, KEY_OWNERS, "keys array<string>, paths array<string>", "append", GroupStateTimeout.NoTimeout)


TOLD = "archive_id long, attempt_id long, finished_at timestamp, first_sent_at timestamp, delay_s double, in_time boolean"


def match_notices(attempts: DataFrame, notifications: DataFrame, within_hours: int = 24) -> DataFrame:
    """An outer join of two streams: each successful upload with the first notice of its archive that was
    sent within ``within_hours`` after it, in whatever order and however late the two arrive.

    An upload is given out at once, and again whenever something of its archive arrives; the last row of an
    attempt_id holds. ``latest_matches`` picks it. State holds the uploads and notice times of each archive.
    """
    upload = F.struct("attempt_id", "finished_at")
    done = attempts.where(is_2xx(F.col("http_status"))).select("archive_id", upload.alias("upload"), F.lit(None).cast("timestamp").alias("sent_at"))
    told = notifications.select("archive_id", F.lit(None).cast(done.schema["upload"].dataType).alias("upload"), "sent_at")
    seen = done.union(told).groupBy("archive_id").agg(F.collect_set("upload").alias("uploads"), F.collect_set("sent_at").alias("sent"))
    at, hours = F.col("upload.finished_at"), F.make_dt_interval(hours=F.lit(within_hours))
    first = F.array_min(F.filter("sent", lambda t: (t >= at) & (t <= at + hours)))
    found = seen.select("archive_id", "sent", F.explode("uploads").alias("upload")).select("archive_id", "upload.*", first.alias("first_sent_at"))
    return found.withColumns({"delay_s": (F.unix_micros("first_sent_at") - F.unix_micros("finished_at")) / 1e6,
                              "in_time": F.col("first_sent_at").isNotNull()})


def latest_matches(found: DataFrame) -> DataFrame:
    """The last row of each attempt_id among the ``results`` of ``match_notices``."""
    columns = [c for c in found.columns if c != "batch"]
    return found.groupBy("attempt_id").agg(F.max_by(F.struct(*columns), "batch").alias("last")).select("last.*")
