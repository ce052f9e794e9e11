"""Jobs compared row for row (as multisets) with their reference SQL run by DuckDB."""

import pytest

from eventflow.plans import landed, messages, offsets
from tests.conftest import assert_same_rows

CASES = [
    (landed.url_type_counts, landed.URL_TYPE_COUNTS_SQL),
    (landed.daily_active_users, landed.DAILY_ACTIVE_USERS_SQL),
    (landed.user_event_counts, landed.USER_EVENT_COUNTS_SQL),
    (landed.top_users, landed.TOP_USERS_SQL),
    (landed.hourly_rollup_cube, landed.HOURLY_ROLLUP_CUBE_SQL),
    (landed.tumbling_window_counts, landed.TUMBLING_WINDOW_COUNTS_SQL),
    (landed.sliding_window_counts, landed.SLIDING_WINDOW_COUNTS_SQL),
    (landed.user_sessions, landed.USER_SESSIONS_SQL),
    (landed.url_transition_counts, landed.URL_TRANSITION_COUNTS_SQL),
    (landed.funnel_conversion, landed.FUNNEL_CONVERSION_SQL),
    (landed.event_validation, landed.EVENT_VALIDATION_SQL),
    (landed.user_id_normalize, landed.USER_ID_NORMALIZE_SQL),
    (landed.landed_time_slice, landed.LANDED_TIME_SLICE_SQL),
    (landed.partitioned_landing, landed.PARTITIONED_LANDING_SQL),
    (landed.purchase_attribution, landed.PURCHASE_ATTRIBUTION_SQL),
    (landed.purchase_paths, landed.PURCHASE_PATHS_SQL),
    (landed.weekly_user_retention, landed.WEEKLY_USER_RETENTION_SQL),
    (offsets.offset_ranges, offsets.OFFSET_RANGES_SQL),
    (offsets.topic_partition_stats, offsets.TOPIC_PARTITION_STATS_SQL),
    (offsets.topic_throughput_per_minute, offsets.TOPIC_THROUGHPUT_PER_MINUTE_SQL),
    (offsets.offset_for_time, offsets.OFFSET_FOR_TIME_SQL),
    (offsets.offset_log_audit, offsets.OFFSET_LOG_AUDIT_SQL),
    (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (offsets.double_consumed_messages, offsets.DOUBLE_CONSUMED_MESSAGES_SQL),
    (offsets.skip_empty_batches, offsets.SKIP_EMPTY_BATCHES_SQL),
    (messages.topic_read, messages.TOPIC_READ_SQL),
    (messages.compact_topic_by_key, messages.COMPACT_TOPIC_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, duck, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_duck, sql)
