"""Delivery-log jobs against their reference SQL, on the small and the odd data sets."""

from __future__ import annotations

import pytest

from lake_export.plans import deliveries as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.upload_final_status, Q.UPLOAD_FINAL_STATUS_SQL),
    (Q.upload_error_summary, Q.UPLOAD_ERROR_SUMMARY_SQL),
    (Q.spool_fallback_daily, Q.SPOOL_FALLBACK_DAILY_SQL),
    (Q.upload_throughput_daily, Q.UPLOAD_THROUGHPUT_DAILY_SQL),
    (Q.inventory_orphans, Q.INVENTORY_ORPHANS_SQL),
    (Q.bucket_usage_report, Q.BUCKET_USAGE_REPORT_SQL),
    (Q.delivery_reconciliation, Q.DELIVERY_RECONCILIATION_SQL),
    (Q.log_lateness_profile, Q.LOG_LATENESS_PROFILE_SQL),
    (Q.end_to_end_latency, Q.END_TO_END_LATENCY_SQL),
    (Q.run_summary, Q.RUN_SUMMARY_SQL),
    (Q.resume_deliveries, Q.RESUME_DELIVERIES_SQL),
    (Q.notification_dedupe, Q.NOTIFICATION_DEDUPE_SQL),
    (Q.notification_outcomes, Q.NOTIFICATION_OUTCOMES_SQL),
    (Q.assign_object_keys, Q.ASSIGN_OBJECT_KEYS_SQL),
    (Q.object_key_clashes, Q.OBJECT_KEY_CLASHES_SQL),
    (Q.archive_size_outliers, Q.ARCHIVE_SIZE_OUTLIERS_SQL),
    (Q.url_expiry_audit, Q.URL_EXPIRY_AUDIT_SQL),
    (Q.notification_url_check, Q.NOTIFICATION_URL_CHECK_SQL),
    (Q.parse_token_responses, Q.PARSE_TOKEN_RESPONSES_SQL),
    (Q.token_failure_daily, Q.TOKEN_FAILURE_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_distinct_keys_of_small_groups_are_exact(spark):
    from pyspark.sql import functions as F

    from lake_export.operators.logs import approx_distinct_keys_daily
    at = F.to_timestamp(F.lit("2026-01-01 12:00:00"))
    rows = spark.range(15000).select(
        F.col("id").alias("attempt_id"), F.col("id").alias("archive_id"), (F.col("id") % 1000).cast("string").alias("bucket"),
        F.col("id").cast("string").alias("object_key"), F.lit(1).alias("attempt"), F.lit("stream").alias("mode"),
        F.lit(200).alias("http_status"), F.lit(None).cast("string").alias("error"), F.lit(1).cast("long").alias("bytes_sent"),
        at.alias("started_at"), at.alias("finished_at"), at.alias("logged_at"))
    assert {r.n_keys_approx for r in approx_distinct_keys_daily(rows).collect()} == {15.0}
