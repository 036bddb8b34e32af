"""Jobs over the delivery logs: uploads, notifications, inventory, runs and keys.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results over the raw tables (DuckDB dialect) and
are compared with the jobs in the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.functions.tokens import parse_token_body
from lake_export.functions.times import is_2xx, utc_date
from lake_export.operators import keys as K
from lake_export.operators import logs as LG
from lake_export.operators import notices as N
from lake_export.operators import outlook
from lake_export.session import ensure_shipped, new_work_dir
from lake_export.sources.tables import read_table

DEFAULT_BUCKET = "export-archive"
SCORED_SINCE = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def upload_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.upload_final_status(_t(spark, data_dir, "upload_attempts"))


def upload_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.upload_error_summary(_t(spark, data_dir, "upload_attempts"))


def spool_fallback_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.spool_fallback_daily(_t(spark, data_dir, "upload_attempts"))


def upload_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.upload_throughput_daily(_t(spark, data_dir, "upload_attempts"))


def approx_distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.approx_distinct_keys_daily(_t(spark, data_dir, "upload_attempts"))


def upload_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.upload_duration_quantiles(_t(spark, data_dir, "upload_attempts"))


def inventory_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.inventory_orphans(_t(spark, data_dir, "bucket_inventory"), _t(spark, data_dir, "upload_attempts"))


def bucket_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.bucket_usage_report(_t(spark, data_dir, "bucket_inventory"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.delivery_reconciliation(_t(spark, data_dir, "archive_log"), _t(spark, data_dir, "upload_attempts"),
                                      _t(spark, data_dir, "bucket_inventory"))


def log_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.log_lateness_profile(_t(spark, data_dir, "archive_log"), _t(spark, data_dir, "upload_attempts"))


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.end_to_end_latency(_t(spark, data_dir, "archive_log"), _t(spark, data_dir, "upload_attempts"),
                                 _t(spark, data_dir, "notifications"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.run_summary(_t(spark, data_dir, "archive_log"), _t(spark, data_dir, "upload_attempts"),
                          _t(spark, data_dir, "notifications"))


def resume_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.resume_deliveries(_t(spark, data_dir, "archive_log"), _t(spark, data_dir, "upload_attempts"),
                                _t(spark, data_dir, "notifications"))


def notification_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.notification_dedupe(_t(spark, data_dir, "notifications"))


def notification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.notification_outcomes(_t(spark, data_dir, "notifications"))


def url_expiry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.url_expiry_audit(_t(spark, data_dir, "notifications"))


def notification_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.notification_url_check(_t(spark, data_dir, "notifications"))


def parse_token_responses(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed tokens with validity and reason; invalid answers go to ``quarantine`` below the work folder
    with their reason and raw body."""
    work = work_dir or new_work_dir(spark, "token-responses")
    parsed = parsed_tokens(_t(spark, data_dir, "token_responses"))
    parsed.where(~F.col("valid")).select("response_id", "client_id", "requested_at", "http_status", "reason", "body").write.parquet(f"{work}/quarantine")
    return parse_token_responses_result(parsed)


def parse_token_responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_token_responses(spark, data_dir)


def parsed_tokens(responses: DataFrame) -> DataFrame:
    """Typed tokens from raw answers; invalid ones carry the first failing reason."""
    ensure_shipped(responses.sparkSession)
    p = responses.select("response_id", "client_id", "requested_at", "http_status", "body",
                         parse_token_body(F.col("body")).alias("t"))
    return p.select("response_id", "client_id", "requested_at", F.col("t.reason").isNull().alias("valid"),
                    F.col("t.access_token").alias("access_token"), F.col("t.token_type").alias("token_type"),
                    F.col("t.expires_in").alias("expires_in"), F.col("t.reason").alias("reason"),
                    "http_status", "body")


def parse_token_responses_result(parsed: DataFrame) -> DataFrame:
    return parsed.select("response_id", "client_id", "requested_at", "valid", "access_token", "token_type",
                         "expires_in", "reason")


def token_failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_tokens(_t(spark, data_dir, "token_responses"))
    ok_status = is_2xx(F.col("http_status"))
    mismatch = (F.col("valid") & ~ok_status) | (~F.col("valid") & ok_status)
    day = utc_date(F.col("requested_at")).alias("day")
    per = (p.groupBy("client_id", day)
           .agg(F.count(F.lit(1)).cast("long").alias("n_requests"),
                F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("n_valid"),
                F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("n_invalid"),
                F.sum(F.when(mismatch, 1).otherwise(0)).cast("long").alias("n_mismatch")))
    reasons = (p.where(~F.col("valid")).groupBy("client_id", day.alias("day"), "reason")
               .agg(F.count(F.lit(1)).cast("long").alias("c"))
               .groupBy("client_id", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("reason", "c"))).alias("reasons")))
    return (per.join(reasons, ["client_id", "day"], "left")
            .withColumn("reasons", F.coalesce("reasons", F.create_map().cast("map<string,bigint>"))))


def assign_object_keys(spark: SparkSession, data_dir: str, bucket: str = DEFAULT_BUCKET, work_dir: str | None = None) -> DataFrame:
    """A key for each archive path; ``clashes`` below the work folder has the keys that several paths share."""
    work = work_dir or new_work_dir(spark, "object-keys")
    K.object_key_clashes(_t(spark, data_dir, "archive_log")).select("object_key", "paths").write.parquet(f"{work}/clashes")
    return K.assign_object_keys(_t(spark, data_dir, "archive_log"), bucket)


def object_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.object_key_clashes(_t(spark, data_dir, "archive_log"))


def restore_paths_from_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory paths for every stored object, restored from its flat key."""
    inv = _t(spark, data_dir, "bucket_inventory").dropDuplicates(["bucket", "object_key"])
    return K.restore_paths(inv.select("bucket", "object_key", "size"))


def archive_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.archive_size_outliers(_t(spark, data_dir, "archive_log"))


def predict_upload_failure(spark: SparkSession, data_dir: str, since: dt.datetime = SCORED_SINCE) -> DataFrame:
    """Chance of failing of each upload attempt since a date, learned from the earlier ones."""
    return outlook.predict_upload_failure(_t(spark, data_dir, "upload_attempts"), _t(spark, data_dir, "archive_log"), since)


def forecast_daily_export_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each bucket is to expect on each of the next 14 days."""
    return outlook.forecast_daily_bytes(_t(spark, data_dir, "upload_attempts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

ATTEMPTS_CTE = "attempts AS (SELECT DISTINCT ON (attempt_id) * FROM upload_attempts)"
NOTICES_CTE = "notices AS (SELECT DISTINCT ON (notice_id) * FROM notifications)"
ARCHIVES_CTE = "archives AS (SELECT DISTINCT ON (archive_id) * FROM archive_log)"
UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

UPLOAD_FINAL_STATUS_SQL = f"""WITH {ATTEMPTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY archive_id ORDER BY finished_at DESC, attempt DESC,
                                                                    attempt_id DESC) AS rn FROM attempts),
agg AS (SELECT archive_id, count(*) AS n_attempts, bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS ok,
               min(started_at) AS first_started, max(finished_at) AS last_finished FROM attempts GROUP BY 1)
SELECT r.archive_id, r.bucket, r.object_key, CAST(a.n_attempts AS BIGINT) AS n_attempts,
       r.http_status AS final_status, r.mode AS final_mode, a.ok, a.first_started, a.last_finished
FROM ranked r JOIN agg a USING (archive_id) WHERE r.rn = 1
"""

UPLOAD_ERROR_SUMMARY_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT {UTC_DAY.format(c='finished_at')} AS day, bucket,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status BETWEEN 200 AND 299 THEN 'ok'
            ELSE 'http_' || CAST(http_status AS VARCHAR) END AS outcome,
       CAST(count(*) AS BIGINT) AS n_attempts, CAST(count(DISTINCT archive_id) AS BIGINT) AS n_archives,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
FROM attempts GROUP BY 1, 2, 3
"""

SPOOL_FALLBACK_DAILY_SQL = f"""WITH {ATTEMPTS_CTE},
per AS (SELECT archive_id, min(started_at) AS first_started,
               bool_or(mode = 'spool') AS spooled,
               bool_or(mode = 'spool' AND coalesce(http_status BETWEEN 200 AND 299, false)) AS spool_ok,
               bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS any_ok
        FROM attempts GROUP BY 1)
SELECT {UTC_DAY.format(c='first_started')} AS day, CAST(count(*) AS BIGINT) AS n_archives,
       CAST(sum(CASE WHEN spooled THEN 1 ELSE 0 END) AS BIGINT) AS n_spooled,
       CAST(sum(CASE WHEN spool_ok THEN 1 ELSE 0 END) AS BIGINT) AS n_spool_ok,
       CAST(sum(CASE WHEN NOT any_ok THEN 1 ELSE 0 END) AS BIGINT) AS n_failed,
       sum(CASE WHEN spooled THEN 1 ELSE 0 END) / count(*) AS spool_rate
FROM per GROUP BY 1
"""

UPLOAD_THROUGHPUT_DAILY_SQL = f"""WITH {ATTEMPTS_CTE},
ok AS (SELECT * FROM attempts WHERE http_status BETWEEN 200 AND 299),
g AS (SELECT bucket, {UTC_DAY.format(c='finished_at')} AS day, CAST(count(*) AS BIGINT) AS n_ok,
             CAST(sum(bytes_sent) AS BIGINT) AS bytes,
             sum(epoch_us(finished_at) - epoch_us(started_at)) AS micros
      FROM ok GROUP BY 1, 2)
SELECT bucket, day, n_ok, bytes, micros / 1000000.0 AS seconds,
       CASE WHEN micros = 0 THEN NULL ELSE bytes / 1000000.0 / (micros / 1000000.0) END AS mb_per_s
FROM g
"""

INVENTORY_ORPHANS_SQL = """
SELECT i.bucket, i.object_key, i.size, i.last_modified, i.storage_class
FROM (SELECT DISTINCT ON (bucket, object_key) * FROM bucket_inventory) i
WHERE NOT EXISTS (SELECT 1 FROM upload_attempts u WHERE u.bucket = i.bucket AND u.object_key = i.object_key
                  AND u.http_status BETWEEN 200 AND 299)
"""

BUCKET_USAGE_REPORT_SQL = """
SELECT bucket, storage_class, CAST(count(*) AS BIGINT) AS n_objects, CAST(sum(size) AS BIGINT) AS bytes,
       min(last_modified) AS oldest, max(last_modified) AS newest,
       CAST(sum(CASE WHEN ends_with(object_key, '.tar') THEN 1 ELSE 0 END) AS BIGINT) AS n_tar
FROM (SELECT DISTINCT ON (bucket, object_key) * FROM bucket_inventory) GROUP BY 1, 2
"""

DELIVERY_RECONCILIATION_SQL = f"""WITH {ATTEMPTS_CTE}, {ARCHIVES_CTE},
ok AS (SELECT *, row_number() OVER (PARTITION BY archive_id ORDER BY finished_at DESC, attempt_id DESC) AS rn
       FROM attempts WHERE http_status BETWEEN 200 AND 299),
up AS (SELECT archive_id, bucket, object_key, bytes_sent FROM ok WHERE rn = 1),
inv AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, size FROM bucket_inventory)
SELECT a.archive_id, up.bucket, up.object_key, up.bytes_sent AS uploaded_bytes, inv.size AS stored_bytes,
       CASE WHEN up.archive_id IS NULL THEN 'not_uploaded' WHEN inv.object_key IS NULL THEN 'missing'
            WHEN inv.size <> up.bytes_sent THEN 'size_mismatch' ELSE 'stored' END AS state
FROM archives a LEFT JOIN up ON a.archive_id = up.archive_id
LEFT JOIN inv ON up.bucket = inv.bucket AND up.object_key = inv.object_key
"""

LOG_LATENESS_PROFILE_SQL = f"""WITH {ATTEMPTS_CTE}, {ARCHIVES_CTE},
late AS (
  SELECT 'archive_log' AS log, epoch_us(logged_at) - epoch_us(created) AS us FROM archives
  UNION ALL
  SELECT 'upload_attempts', epoch_us(logged_at) - epoch_us(finished_at) FROM attempts)
SELECT log, CASE WHEN us < 60000000 THEN '<1m' WHEN us < 3600000000 THEN '1m-1h'
                 WHEN us < 86400000000 THEN '1h-1d' ELSE '>=1d' END AS band,
       CAST(count(*) AS BIGINT) AS n_rows, max(us) / 1000000.0 AS max_lateness_s
FROM late GROUP BY 1, 2
"""

END_TO_END_LATENCY_SQL = f"""WITH {ATTEMPTS_CTE}, {NOTICES_CTE}, {ARCHIVES_CTE},
up AS (SELECT archive_id, min(finished_at) AS uploaded_at FROM attempts WHERE http_status BETWEEN 200 AND 299
       GROUP BY 1),
nt AS (SELECT archive_id, min(sent_at) AS notified_at FROM notices WHERE http_status BETWEEN 200 AND 299
       GROUP BY 1)
SELECT a.archive_id, a.created, up.uploaded_at, nt.notified_at,
       (epoch_us(up.uploaded_at) - epoch_us(a.created)) / 1000000.0 AS upload_s,
       (epoch_us(nt.notified_at) - epoch_us(up.uploaded_at)) / 1000000.0 AS notify_s
FROM archives a LEFT JOIN up USING (archive_id) LEFT JOIN nt USING (archive_id)
"""

ARCHIVE_FLAGS_CTE = f"""{ATTEMPTS_CTE}, {NOTICES_CTE}, {ARCHIVES_CTE},
up AS (SELECT archive_id, bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS uploaded,
              count(*) AS attempts FROM attempts GROUP BY 1),
nt AS (SELECT archive_id, bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS notified
       FROM notices GROUP BY 1),
flags AS (SELECT a.*, coalesce(up.uploaded, false) AS uploaded, coalesce(nt.notified, false) AS notified,
                 CAST(coalesce(up.attempts, 0) AS BIGINT) AS attempts
          FROM archives a LEFT JOIN up USING (archive_id) LEFT JOIN nt USING (archive_id))"""

RUN_SUMMARY_SQL = f"""WITH {ARCHIVE_FLAGS_CTE}
SELECT run_id, CAST(count(*) AS BIGINT) AS n_archives, CAST(count(DISTINCT archive_path) AS BIGINT) AS n_paths,
       CAST(sum(archive_bytes) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN archive_bytes IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unknown_size,
       CAST(sum(CASE WHEN uploaded THEN 1 ELSE 0 END) AS BIGINT) AS n_uploaded,
       CAST(sum(CASE WHEN notified THEN 1 ELSE 0 END) AS BIGINT) AS n_notified,
       min(created) AS first_created, max(created) AS last_created
FROM flags GROUP BY run_id
"""

RESUME_DELIVERIES_SQL = f"""WITH {ARCHIVE_FLAGS_CTE}
SELECT archive_id, archive_path,
       replace(CASE WHEN starts_with(archive_path, 'file:/') THEN substr(archive_path, 7) ELSE archive_path END,
               '/', '~') AS object_key,
       CASE WHEN NOT uploaded THEN 'upload' ELSE 'notify' END AS action, attempts
FROM flags WHERE NOT (uploaded AND notified)
"""

NOTIFICATION_DEDUPE_SQL = f"""WITH {NOTICES_CTE},
acc AS (SELECT archive_id, notice_id, sent_at,
               row_number() OVER (PARTITION BY archive_id ORDER BY sent_at, notice_id) AS rn
        FROM notices WHERE http_status BETWEEN 200 AND 299),
agg AS (SELECT archive_id, CAST(count(*) AS BIGINT) AS n_sends,
               CAST(sum(CASE WHEN http_status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted,
               CAST(sum(CASE WHEN http_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unanswered
        FROM notices GROUP BY 1)
SELECT agg.archive_id, acc.notice_id AS first_notice_id, acc.sent_at AS first_sent_at, n_sends, n_accepted,
       n_unanswered, n_accepted >= 1 AS delivered
FROM agg LEFT JOIN acc ON agg.archive_id = acc.archive_id AND acc.rn = 1
"""

NOTIFICATION_OUTCOMES_SQL = f"""WITH {NOTICES_CTE},
firsts AS (SELECT notice_id, row_number() OVER (PARTITION BY archive_id ORDER BY sent_at, notice_id) AS rn
           FROM notices)
SELECT producer_id, {UTC_DAY.format(c='sent_at')} AS day, CAST(count(*) AS BIGINT) AS n_sends,
       CAST(sum(CASE WHEN http_status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted,
       CAST(sum(CASE WHEN http_status = 409 THEN 1 ELSE 0 END) AS BIGINT) AS n_conflict,
       CAST(sum(CASE WHEN http_status BETWEEN 500 AND 599 THEN 1 ELSE 0 END) AS BIGINT) AS n_error,
       CAST(sum(CASE WHEN http_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unanswered,
       CAST(sum(CASE WHEN f.rn > 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_resends
FROM notices n JOIN firsts f USING (notice_id) GROUP BY 1, 2
"""

ASSIGN_OBJECT_KEYS_SQL = f"""WITH paths AS (SELECT DISTINCT archive_path FROM archive_log),
keyed AS (SELECT archive_path,
                 replace(CASE WHEN starts_with(archive_path, 'file:/') THEN substr(archive_path, 7)
                              ELSE archive_path END, '/', '~') AS object_key FROM paths),
counted AS (SELECT *, count(*) OVER (PARTITION BY object_key) AS n FROM keyed)
SELECT archive_path, '{DEFAULT_BUCKET}' AS bucket, object_key FROM counted WHERE n = 1
"""

OBJECT_KEY_CLASHES_SQL = """WITH keyed AS (
  SELECT archive_id, archive_path,
         replace(CASE WHEN starts_with(archive_path, 'file:/') THEN substr(archive_path, 7) ELSE archive_path END,
                 '/', '~') AS object_key
  FROM archive_log)
SELECT object_key, CAST(count(DISTINCT archive_path) AS BIGINT) AS n_paths,
       list_sort(list(DISTINCT archive_path)) AS paths, CAST(count(DISTINCT archive_id) AS BIGINT) AS n_archives
FROM keyed GROUP BY object_key HAVING count(DISTINCT archive_path) >= 2
"""

ARCHIVE_SIZE_OUTLIERS_SQL = f"""WITH {ARCHIVES_CTE},
a AS (SELECT archive_id, regexp_replace(regexp_replace(root, '/$', ''), '^file:///', 'file:/') AS root,
             archive_bytes FROM archives WHERE archive_bytes IS NOT NULL),
roots AS (SELECT root, median(archive_bytes) AS m FROM a GROUP BY root HAVING count(*) >= 5),
dev AS (SELECT a.*, r.m, abs(a.archive_bytes - r.m) AS dev FROM a JOIN roots r USING (root)),
mad AS (SELECT root, median(dev) AS d FROM dev GROUP BY root)
SELECT archive_id, root, archive_bytes, CAST(m AS DOUBLE) AS median_bytes,
       CASE WHEN d = 0 THEN NULL ELSE (archive_bytes - m) / (1.4826 * d) END AS robust_z
FROM dev JOIN mad USING (root)
WHERE CASE WHEN d = 0 THEN archive_bytes <> m ELSE dev > 5 * 1.4826 * d END
"""

URL_EXPIRY_AUDIT_SQL = f"""WITH {NOTICES_CTE},
u AS (SELECT notice_id, archive_id, sent_at,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.url') END AS url FROM notices),
p AS (SELECT *, regexp_extract(url, '[?&]X-Amz-Date=([^&#]*)', 1) AS d,
             regexp_extract(url, '[?&]X-Amz-Expires=([^&#]*)', 1) AS e FROM u),
t AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{{8}}T[0-9]{{6}}Z') AND regexp_full_match(e, '[0-9]+')
                     THEN try_strptime(d, '%Y%m%dT%H%M%SZ') END AS signed_naive FROM p),
v AS (SELECT *, CASE WHEN signed_naive IS NOT NULL THEN timezone('UTC', signed_naive) END AS signed_at FROM t),
w AS (SELECT *, signed_at + to_seconds(TRY_CAST(e AS BIGINT)) AS expires_at FROM v)
SELECT notice_id, archive_id, signed_at, CASE WHEN signed_at IS NULL THEN NULL ELSE expires_at END AS expires_at,
       sent_at,
       CASE WHEN url IS NULL OR url = '' OR signed_at IS NULL THEN 'unparsable'
            WHEN sent_at >= expires_at THEN 'expired' ELSE 'valid' END AS status
FROM w
"""

NOTIFICATION_URL_CHECK_SQL = f"""WITH {NOTICES_CTE},
u AS (SELECT notice_id, archive_id, bucket, object_key,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.url') END AS url FROM notices),
p AS (SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM u),
s AS (SELECT *, substr(path, 2) AS rest FROM p),
k AS (SELECT *,
             url_decode(CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) ELSE rest END)
               AS b,
             url_decode(CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) ELSE '' END) AS k
      FROM s),
r AS (SELECT *, CASE WHEN url IS NULL THEN 'unparsable' WHEN url = '' THEN 'empty_url'
                     WHEN b <> bucket THEN 'bucket' WHEN k <> object_key THEN 'key' END AS reason FROM k)
SELECT notice_id, archive_id,
       CASE WHEN url IS NULL OR url = '' THEN NULL ELSE b END AS url_bucket,
       CASE WHEN url IS NULL OR url = '' THEN NULL ELSE k END AS url_key,
       reason IS NULL AS matches, reason
FROM r
"""

PARSED_TOKENS_CTE = """j AS (
  SELECT response_id, client_id, requested_at, http_status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj
  FROM token_responses),
t AS (SELECT *,
             CASE WHEN is_obj THEN json_type(body, '$.access_token') END AS at_type,
             CASE WHEN is_obj THEN json_type(body, '$.token_type') END AS tt_type,
             CASE WHEN is_obj THEN json_type(body, '$.expires_in') END AS ei_type FROM j),
r AS (SELECT *,
             CASE WHEN NOT is_obj THEN 'not_json'
                  WHEN at_type IS DISTINCT FROM 'VARCHAR' THEN 'no_access_token'
                  WHEN tt_type IS DISTINCT FROM 'VARCHAR' THEN 'no_token_type'
                  WHEN ei_type IS NOT NULL AND ei_type <> 'NULL'
                       AND (ei_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            OR trunc(CAST(json_extract(body, '$.expires_in') AS DOUBLE)) NOT BETWEEN -2147483648
                               AND 2147483647) THEN 'bad_expires_in' END AS reason FROM t),
parsed AS (
  SELECT response_id, client_id, requested_at, http_status, reason IS NULL AS valid,
         CASE WHEN reason IS NULL THEN json_extract_string(body, '$.access_token') END AS access_token,
         CASE WHEN reason IS NULL THEN json_extract_string(body, '$.token_type') END AS token_type,
         CASE WHEN reason IS NULL AND ei_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(trunc(CAST(json_extract(body, '$.expires_in') AS DOUBLE)) AS INTEGER) END AS expires_in,
         reason
  FROM r)"""

PARSE_TOKEN_RESPONSES_SQL = "WITH " + PARSED_TOKENS_CTE + """
SELECT response_id, client_id, requested_at, valid, access_token, token_type, expires_in, reason FROM parsed
"""

TOKEN_FAILURE_DAILY_SQL = "WITH " + PARSED_TOKENS_CTE + f""",
reasons AS (SELECT client_id, {UTC_DAY.format(c='requested_at')} AS day, reason, count(*) AS c
            FROM parsed WHERE NOT valid GROUP BY 1, 2, 3),
rmap AS (SELECT client_id, day, map_from_entries(list({{'k': reason, 'v': CAST(c AS BIGINT)}})) AS reasons
         FROM reasons GROUP BY 1, 2),
per AS (SELECT client_id, {UTC_DAY.format(c='requested_at')} AS day, CAST(count(*) AS BIGINT) AS n_requests,
               CAST(sum(CASE WHEN valid THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
               CAST(sum(CASE WHEN valid THEN 0 ELSE 1 END) AS BIGINT) AS n_invalid,
               CAST(sum(CASE WHEN valid <> coalesce(http_status BETWEEN 200 AND 299, false) THEN 1 ELSE 0 END)
                    AS BIGINT) AS n_mismatch
        FROM parsed GROUP BY 1, 2)
SELECT per.*, coalesce(rmap.reasons, MAP {{}}) AS reasons
FROM per LEFT JOIN rmap ON per.client_id = rmap.client_id AND per.day = rmap.day
"""
