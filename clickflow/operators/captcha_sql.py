"""DuckDB statements for the captcha jobs, used by the tests to check the Spark plans."""

from .decode_sql import DECODED_CTE

VERIFIED_BROWSERS_SQL = "WITH " + DECODED_CTE + """
SELECT browser_hash, topic, "partition", "offset", ts
FROM (SELECT *, row_number() OVER (PARTITION BY browser_hash
                                   ORDER BY ts, topic, "partition", "offset") AS rn
      FROM verifications WHERE browser_hash IS NOT NULL)
WHERE rn = 1
"""

CAPTCHA_STATUS_SQL = "WITH " + DECODED_CTE + """,
view_totals AS (SELECT browser_hash, count(*) AS view_count FROM views
                WHERE browser_hash IS NOT NULL GROUP BY 1),
verified_set AS (SELECT DISTINCT browser_hash AS verified_hash FROM verifications
                 WHERE browser_hash IS NOT NULL)
SELECT browser_hash, view_count, verified_hash IS NOT NULL AS verified,
       CASE WHEN verified_hash IS NULL THEN view_count ELSE 0 END AS status
FROM view_totals LEFT JOIN verified_set ON browser_hash = verified_hash
"""

_STATUS_CTE = DECODED_CTE + """,
browser_events AS (
    SELECT topic, "partition", "offset", ts, browser_hash,
           bool_or(is_view) AS is_view, bool_or(is_verification) AS is_verification
    FROM (SELECT topic, "partition", "offset", ts, browser_hash,
                 true AS is_view, false AS is_verification FROM views
          UNION ALL
          SELECT topic, "partition", "offset", ts, browser_hash, false, true FROM verifications)
    WHERE browser_hash IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *,
           CAST(sum(CASE WHEN is_view THEN 1 ELSE 0 END) OVER w AS BIGINT) AS view_count,
           bool_or(is_verification) OVER w AS verified_so_far
    FROM browser_events
    WINDOW w AS (PARTITION BY browser_hash ORDER BY ts, topic, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
status_changes AS (
    SELECT browser_hash, topic, "partition", "offset", ts, view_count,
           CASE WHEN verified_so_far THEN 0 ELSE view_count END AS status, is_view
    FROM running WHERE view_count >= 1
)
"""

CAPTCHA_STATUS_CHANGELOG_SQL = "WITH " + _STATUS_CTE + """
SELECT * EXCLUDE (is_view) FROM status_changes
"""

CAPTCHA_LOOKUP_CHANGELOG_SQL = "WITH " + _STATUS_CTE + """
SELECT * EXCLUDE (is_view) FROM status_changes WHERE is_view
"""

CAPTCHA_THRESHOLD_FEED_SQL = "WITH " + _STATUS_CTE + """
SELECT * EXCLUDE (is_view) FROM status_changes WHERE status >= 5
"""

CAPTCHA_ALERTS_SQL = "WITH " + _STATUS_CTE + """
SELECT browser_hash, topic, "partition", "offset", ts, view_count
FROM status_changes WHERE is_view AND view_count = 5 AND status = 5
"""

CAPTCHA_ALERTS_LATEST_SQL = "WITH " + _STATUS_CTE + """
SELECT browser_hash, topic, "partition", "offset", ts, view_count
FROM status_changes
WHERE is_view AND view_count = 5
  AND browser_hash NOT IN (SELECT browser_hash FROM verifications
                           WHERE browser_hash IS NOT NULL)
"""

CAPTCHA_TOPIC_RECORDS_SQL = "WITH " + DECODED_CTE + """
SELECT encode(browser_hash) AS key, unhex('00000001') AS value, 'captchaStream' AS topic,
       topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, ts
FROM verifications WHERE browser_hash IS NOT NULL
"""

CAPTCHA_OUTCOMES_SQL = "WITH alerts AS (" + CAPTCHA_ALERTS_SQL + "), first_verified AS (" \
    + VERIFIED_BROWSERS_SQL + "), " + DECODED_CTE + """
SELECT a.browser_hash, a.ts AS alert_ts, f.ts AS verified_ts,
       (epoch_us(f.ts) - epoch_us(a.ts)) // 1000 AS response_ms,
       (SELECT count(*) FROM views v WHERE v.browser_hash = a.browser_hash
          AND (v.ts, v.topic, v."partition", v."offset") > (a.ts, a.topic, a."partition", a."offset")
          AND (f.ts IS NULL OR (v.ts, v.topic, v."partition", v."offset")
                             < (f.ts, f.topic, f."partition", f."offset"))) AS views_meanwhile
FROM alerts a LEFT JOIN first_verified f USING (browser_hash)
"""

CAPTCHA_LOOKUP_TABLE_SQL = "WITH " + DECODED_CTE + """
SELECT browser_hash, 1 AS verified, max(ts) AS updated_at
FROM verifications WHERE browser_hash IS NOT NULL GROUP BY browser_hash
"""
