"""Jobs over the landed click-event table: counts, windows, sessions, funnels, graphs, checks.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Unless a job says
otherwise, rows equal in all five columns are one event (earlier runs replayed batches and
landed them twice), and user ids, URLs and types are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.asof import last_clicks
from eventflow.operators.funnel import funnel
from eventflow.operators.graph import pagerank
from eventflow.operators.paths import path_counts, user_paths
from eventflow.operators.quality import uniformity, user_id_spellings, validation_flags
from eventflow.operators.retention import weekly_retention
from eventflow.operators.sessions import sessions, transitions
from eventflow.operators.sketches import distinct_per_day, heavy_hitters
from eventflow.operators.windows import (
    daily_activity,
    distinct_events,
    hourly_cube,
    sliding_counts,
    tumbling_counts,
    utc_day,
)
from eventflow.session import tasks_for, work_path
from eventflow.sources.generator import EVENT_TYPES, URLS
from eventflow.sources.tables import EVENT_COLUMNS, landed_events


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_events(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))


def url_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events and distinct users per (url, type)."""
    return _events(spark, tables_dir).groupBy("url", "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per UTC day of event time."""
    return daily_activity(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events by type, other types, first and last event time."""
    def of(kind: str):
        return F.count(F.when(F.col("type") == kind, 1))

    return _events(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        of("visit").alias("visits"),
        of("click").alias("clicks"),
        of("purchase").alias("purchases"),
        F.count(F.when(~F.col("type").isin(*EVENT_TYPES), 1)).alias("others"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events (ties by user id), ranked from 1.

    Only the top ``k`` rows leave the per-task partial top-k, so the final ranking window
    runs over ``k`` rows.
    """
    per_user = _events(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "events")


def hourly_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts over every combination of hour, url and type, with subtotals."""
    return hourly_cube(_events(spark, tables_dir))


def tumbling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per one-minute event-time window, url and type."""
    return tumbling_counts(_events(spark, tables_dir))


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per type in ten-minute windows sliding by one minute."""
    return sliding_counts(_events(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user split at gaps of more than thirty minutes, with event and purchase counts."""
    events = landed_events(spark, tables_dir).select(*EVENT_COLUMNS)
    return sessions(events, drop_copies=True, tasks=tasks_for(spark, events.count())).select(
        "user_id", "session_start", "session_end", "events", "purchases"
    )


def url_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between the URLs of consecutive events of a user."""
    return transitions(_events(spark, tables_dir))


def url_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of URLs over the user transition graph."""
    events = _events(spark, tables_dir)
    edges = transitions(events).select(
        F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("transitions").alias("weight")
    )
    nodes = events.select(F.col("url").alias("node"))
    return pagerank(nodes, edges).select(F.col("node").alias("url"), "rank")


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: visitors, then clickers after their visit, then buyers after their click."""
    return funnel(_events(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day from HLL sketches."""
    return distinct_per_day(landed_events(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least one percent of all landed rows, replays included."""
    return heavy_hitters(landed_events(spark, tables_dir), "user_id", share=0.01)


def event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose user, URL or type falls outside the generator's domains."""
    return validation_flags(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))


def user_id_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw user id spelling with its canonical form and row count."""
    return user_id_spellings(landed_events(spark, tables_dir))


def generator_uniformity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of landed URLs and types against the generator's uniform choice."""
    events = _events(spark, tables_dir)
    return uniformity(events, "url", URLS).unionByName(uniformity(events, "type", EVENT_TYPES))


def landed_time_slice(
    spark: SparkSession, tables_dir: str, start_ms: int = 1_741_564_800_000, end_ms: int = 1_741_651_200_000
) -> DataFrame:
    """Landed rows with event time in [start_ms, end_ms); the filter reaches the Parquet scan."""
    events = landed_events(spark, tables_dir).select(*EVENT_COLUMNS)
    return events.where((F.col("ts") >= start_ms) & (F.col("ts") < end_ms))


def write_by_day(events: DataFrame, target: str) -> None:
    """Write events into one folder per UTC event day (``dt=YYYY-MM-DD``).

    Rows are range-partitioned on (dt, id) before the write: each task holds a contiguous run
    of days, so it writes few files, and a day holding a large share of the rows is split
    across several tasks instead of landing in one.
    """
    events.withColumn("dt", utc_day("ts")).repartitionByRange("dt", "id").write.partitionBy("dt").parquet(target)


def partitioned_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed events rewritten into day folders, read back with the ``dt`` column."""
    target = work_path(spark, "landed-by-day")
    write_by_day(landed_events(spark, tables_dir).select(*EVENT_COLUMNS), target)
    return spark.read.parquet(target).select(*EVENT_COLUMNS, F.col("dt").cast("date"))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the same user's latest earlier click, which led to it."""
    return last_clicks(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page paths on which users reach a purchase within a session, with their purchases and users."""
    events = landed_events(spark, tables_dir)
    return path_counts(user_paths(events, tasks=tasks_for(spark, events.count())))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week in which users first appeared and later week: how many of them are active again."""
    return weekly_retention(landed_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables (registered as views under their names); the
# tests compare each job above with its statement.

DISTINCT_EVENTS_SQL = "SELECT DISTINCT id, ts, user_id, url, type FROM landed_events"

URL_TYPE_COUNTS_SQL = f"""
SELECT url, type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({DISTINCT_EVENTS_SQL}) e
GROUP BY url, type
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day,
       count(DISTINCT user_id) AS users,
       count(*) AS events
FROM ({DISTINCT_EVENTS_SQL}) e
GROUP BY 1
"""

USER_EVENT_COUNTS_SQL = f"""
SELECT user_id,
       count(*) AS events,
       count(*) FILTER (WHERE type = 'visit') AS visits,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'purchase') AS purchases,
       count(*) FILTER (WHERE type NOT IN ('visit', 'click', 'purchase')) AS others,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ({DISTINCT_EVENTS_SQL}) e
GROUP BY user_id
"""

TOP_USERS_SQL = f"""
SELECT rank, user_id, events FROM (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events
  FROM (SELECT user_id, count(*) AS events FROM ({DISTINCT_EVENTS_SQL}) e GROUP BY user_id) u
) r
WHERE rank <= 10
"""

HOURLY_ROLLUP_CUBE_SQL = f"""
SELECT hour, url, type, CAST(GROUPING(hour, url, type) AS INTEGER) AS gid, count(*) AS events
FROM (
  SELECT make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour, url, type
  FROM ({DISTINCT_EVENTS_SQL}) e
) h
GROUP BY CUBE (hour, url, type)
"""

TUMBLING_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp((ts - ((ts % 60000) + 60000) % 60000) * 1000) AS window_start, url, type, count(*) AS events
FROM ({DISTINCT_EVENTS_SQL}) e
GROUP BY ALL
"""

SLIDING_WINDOW_COUNTS_SQL = f"""
WITH steps AS (
  SELECT ts - ((ts % 60000) + 60000) % 60000 AS step, type FROM ({DISTINCT_EVENTS_SQL}) e
)
SELECT make_timestamp((step - k * 60000) * 1000) AS window_start,
       make_timestamp((step - k * 60000 + 600000) * 1000) AS window_end,
       type,
       count(*) AS events
FROM steps, range(10) r(k)
GROUP BY ALL
"""

USER_SESSIONS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
flagged AS (
  SELECT user_id, ts, type,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, sid
"""

URL_TRANSITION_COUNTS_SQL = f"""
WITH moves AS (
  SELECT lag(url) OVER (PARTITION BY user_id ORDER BY ts, id, url, type) AS from_url, url AS to_url
  FROM ({DISTINCT_EVENTS_SQL}) e
)
SELECT from_url, to_url, count(*) AS transitions FROM moves WHERE from_url IS NOT NULL GROUP BY ALL
"""

FUNNEL_CONVERSION_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
v AS (SELECT user_id, url, min(ts) AS vt FROM e WHERE type = 'visit' GROUP BY ALL),
c AS (
  SELECT e.user_id, e.url, min(e.ts) AS ct FROM e JOIN v USING (user_id, url)
  WHERE e.type = 'click' AND e.ts >= v.vt GROUP BY ALL
),
b AS (
  SELECT DISTINCT e.user_id, e.url FROM e JOIN c USING (user_id, url)
  WHERE e.type = 'purchase' AND e.ts >= c.ct
)
SELECT v.url, count(*) AS visitors, count(c.ct) AS clickers, count(b.user_id) AS buyers,
       count(c.ct) / count(*) AS click_rate, count(b.user_id) / count(*) AS buy_rate
FROM v LEFT JOIN c USING (user_id, url) LEFT JOIN b USING (user_id, url)
GROUP BY v.url
"""

_GENERATOR_URLS_SQL = ", ".join(f"'{u}'" for u in URLS)

EVENT_VALIDATION_SQL = f"""
SELECT id, ts, user_id, url, type, bad_user, bad_url, bad_type FROM (
  SELECT id, ts, user_id, url, type,
         NOT coalesce(regexp_full_match(user_id, '0|[1-9a-f][0-9a-f]{{0,4}}')
                      AND TRY_CAST('0x' || user_id AS BIGINT) < 1000000, false) AS bad_user,
         url NOT IN ({_GENERATOR_URLS_SQL}) AS bad_url,
         type NOT IN ('visit', 'click', 'purchase') AS bad_type
  FROM landed_events
) f
WHERE bad_user OR bad_url OR bad_type
"""

USER_ID_NORMALIZE_SQL = """
WITH spellings AS (SELECT user_id AS raw, count(*) AS rows FROM landed_events GROUP BY 1),
cleaned AS (
  SELECT raw, rows, lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS c FROM spellings
),
valued AS (SELECT raw, rows, CASE WHEN c <> '' AND ltrim(c, '0') = '' THEN '0' ELSE ltrim(c, '0') END AS v FROM cleaned)
SELECT raw,
       CASE WHEN regexp_full_match(v, '[0-9a-f]{1,5}') AND TRY_CAST('0x' || v AS BIGINT) < 1000000 THEN v END AS canonical,
       rows
FROM valued
"""

LANDED_TIME_SLICE_SQL = """
SELECT id, ts, user_id, url, type FROM landed_events WHERE ts >= 1741564800000 AND ts < 1741651200000
"""

PARTITIONED_LANDING_SQL = """
SELECT id, ts, user_id, url, type, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
FROM landed_events
"""

LANDED_DEDUP_SQL = DISTINCT_EVENTS_SQL

LANDED_ROWS_SQL = "SELECT id, ts, user_id, url, type FROM landed_events"

PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT id, ts, user_id, url, type FROM landed_events),
c AS (
  SELECT user_id, ts, arg_max(id, struct_pack(id := id, url := encode(url))) AS id, arg_max(url, struct_pack(id := id, url := encode(url))) AS url
  FROM e WHERE type = 'click' GROUP BY ALL
)
SELECT p.id, p.ts, p.user_id, p.url, c.id AS click_id, c.ts AS click_ts, c.url AS click_url
FROM (SELECT * FROM e WHERE type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts >= c.ts
"""

WEEKLY_USER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM landed_events WHERE ts BETWEEN 1 AND 253402300799999
),
a AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS users,
       count(*) / CAST(max(count(*)) FILTER (WHERE week = cohort_week) OVER (PARTITION BY cohort_week) AS DOUBLE) AS share
FROM a GROUP BY cohort_week, week
"""

PURCHASE_PATHS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
marked AS (
  SELECT *, CASE WHEN lag(type) OVER w = 'purchase' OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, id, url, type)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, id, url, type) AS part FROM marked),
shown AS (
  SELECT *, lag(url) OVER (PARTITION BY user_id, part ORDER BY ts, id, url, type) IS DISTINCT FROM url AS moved FROM numbered
),
paths AS (
  SELECT user_id, string_agg(url, ' > ' ORDER BY ts, id, url, type) FILTER (WHERE moved) AS path
  FROM shown GROUP BY user_id, part HAVING bool_or(type = 'purchase')
)
SELECT path, count(*) AS purchases, count(DISTINCT user_id) AS users FROM paths GROUP BY path
"""
