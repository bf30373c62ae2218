"""DuckDB statements for the log scans, used by the tests to check the Spark plans."""

LOG_POSITIONS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS record_count,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset
FROM log_records GROUP BY topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT group_id, topic, "partition",
           arg_max(committed_offset, (commit_time, committed_offset)) AS position,
           max(commit_time) AS last_commit_time
    FROM consumer_commits GROUP BY ALL
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL),
record_keys AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT l.group_id, l.topic, l."partition", l.position, l.last_commit_time, e.end_offset,
       e.end_offset - l.position AS offset_lag,
       (SELECT count(*) FROM record_keys r
        WHERE r.topic = l.topic AND r."partition" = l."partition"
          AND r."offset" >= l.position) AS record_lag
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""

LATE_LOG_RECORDS_SQL = """
WITH record_keys AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM log_records
),
scanned AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM record_keys
)
SELECT topic, "partition", "offset", ts,
       (epoch_us(prior_max) - epoch_us(ts)) // 1000 AS lag_ms,
       (epoch_us(prior_max) - epoch_us(ts)) // 1000 > 86400000 AS beyond_allowance
FROM scanned WHERE ts < prior_max
"""

LOGIN_BATCH_EVENTS_SQL = """
WITH positions AS (
    SELECT file_name, loginFailedEvents AS events,
           unnest(range(len(loginFailedEvents))) AS position
    FROM login_failure_batches
    WHERE loginFailedEvents IS NOT NULL AND len(loginFailedEvents) > 0
),
elements AS (
    SELECT file_name, CAST(position AS INTEGER) AS position, events[position + 1] AS e
    FROM positions
)
SELECT file_name, position, e.HOSTNAME AS hostname, e."@version" AS version, e.level AS level,
       e.logger_name AS logger_name, e.appName AS app_name, e.appVersion AS app_version,
       e.thread_name AS thread_name, e.message AS message, e.remoteIP AS remote_ip,
       TRY_CAST(e."@timestamp" AS TIMESTAMPTZ) AS event_time, e.host AS host, e.port AS port
FROM elements WHERE e IS NOT NULL
"""
