"""Jobs over typed columns agree with their oracle SQL in DuckDB."""

import pytest

from tests.oracle import same_rows
from tradeflow.plans import parsing, quality, routing, streams, validation

CASES = [
    (quality.landed_duplicates, quality.LANDED_DUPLICATES_SQL),
    (quality.offset_gaps, quality.OFFSET_GAPS_SQL),
    (quality.hourly_volume_by_partition, quality.HOURLY_VOLUME_BY_PARTITION_SQL),
    (quality.store_duplicates, quality.STORE_DUPLICATES_SQL),
    (quality.partition_lag, quality.PARTITION_LAG_SQL),
    (quality.commit_log_anomalies, quality.COMMIT_LOG_ANOMALIES_SQL),
    (routing.validate_route_desk_exports, routing.VALIDATE_ROUTE_DESK_EXPORTS_SQL),
    (validation.rule_catalog_drift, validation.RULE_CATALOG_DRIFT_SQL),
    (parsing.decode_bodies, parsing.DECODE_BODIES_SQL),
    (streams.stream_source, streams.STREAM_SOURCE_SQL),
    (quality.compact_route_store, quality.COMPACT_ROUTE_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, job, sql, folder, request):
    root = request.getfixturevalue(folder)
    same_rows(job(spark, root), root, sql)
