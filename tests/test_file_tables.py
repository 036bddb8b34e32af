"""File-table jobs against their reference SQL, on the small and the odd data sets."""

from __future__ import annotations

import pytest

from lake_export.plans import files as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.list_files, Q.LIST_FILES_SQL),
    (Q.list_partitions, Q.LIST_PARTITIONS_SQL),
    (Q.latest_partition, Q.LATEST_PARTITION_SQL),
    (Q.archive_members, Q.ARCHIVE_MEMBERS_SQL),
    (Q.directory_usage, Q.DIRECTORY_USAGE_SQL),
    (Q.directory_tree_levels, Q.DIRECTORY_TREE_LEVELS_SQL),
    (Q.discover_partition_values, Q.DISCOVER_PARTITION_VALUES_SQL),
    (Q.stale_archives, Q.STALE_ARCHIVES_SQL),
    (Q.temporary_leftovers, Q.TEMPORARY_LEFTOVERS_SQL),
    (Q.empty_partitions, Q.EMPTY_PARTITIONS_SQL),
    (Q.staging_layout_report, Q.STAGING_LAYOUT_REPORT_SQL),
    (Q.archive_plan, Q.ARCHIVE_PLAN_SQL),
    (Q.blob_listing_mismatch, Q.BLOB_LISTING_MISMATCH_SQL),
    (Q.split_oversized_partitions, Q.SPLIT_OVERSIZED_PARTITIONS_SQL),
    (Q.partitions_to_rearchive, Q.PARTITIONS_TO_REARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, data_dir), duck(data_dir), sql)
    assert n >= 0
