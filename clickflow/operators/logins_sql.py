"""DuckDB statement for the sources of failed logins, used by the tests to check the Spark plan."""

from .decode_sql import DECODED_CTE
from .logs_sql import LOGIN_BATCH_EVENTS_SQL

LOGIN_FAILURE_SOURCES_SQL = "WITH exported AS (" + LOGIN_BATCH_EVENTS_SQL + ")," + DECODED_CTE + """,
logged AS (
    SELECT DISTINCT topic, "partition", "offset", ts, json_extract_string(j, '$.remoteIP') AS remote_ip
    FROM decode_checked WHERE reason IS NULL AND contains(logger_name, 'LoginEvent')
),
failures AS (
    SELECT remote_ip, ts, 0 AS exported FROM logged
    UNION ALL SELECT remote_ip, event_time, 1 FROM exported
),
bursts AS (
    SELECT *, CASE WHEN ts IS NULL THEN 0 ELSE count(*) OVER (
                  PARTITION BY remote_ip ORDER BY ts
                  RANGE BETWEEN CURRENT ROW AND INTERVAL '299.999999 seconds' FOLLOWING) END AS within
    FROM failures WHERE remote_ip IS NOT NULL
)
SELECT remote_ip, count(*) AS failures, CAST(sum(exported) AS BIGINT) AS batch_failures,
       min(ts) AS first_ts, max(ts) AS last_ts, max(within) AS peak_failures
FROM bursts GROUP BY remote_ip
"""
