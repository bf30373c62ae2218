"""DuckDB statements for the windowed jobs, used by the tests to check the Spark plans.

Window starts are computed from epoch microseconds, so they are aligned to
the Unix epoch whatever the session time zone.
"""

from .catalogue_sql import CATALOGUE_CTE
from .decode_sql import DECODED_CTE

_PLACED_CTE = DECODED_CTE + """,
placed AS (
    SELECT browser_hash, topic, "partition", "offset", ts,
           ts - to_microseconds(epoch_us(ts) % 2000000) - to_microseconds(k * 2000000)
               AS window_start
    FROM views, range(3) AS r(k)
    WHERE browser_hash IS NOT NULL
),
in_window AS (
    SELECT *, window_start + INTERVAL 5 SECOND AS window_end FROM placed
    WHERE ts < window_start + INTERVAL 5 SECOND
)
"""

BROWSER_ACTIVITY_SQL = "WITH " + _PLACED_CTE + """
SELECT browser_hash, window_start, window_end, count(*) AS view_count
FROM in_window GROUP BY ALL
"""

BROWSER_ACTIVITY_UPDATES_SQL = "WITH " + _PLACED_CTE + """
SELECT browser_hash, window_start, window_end, topic, "partition", "offset", ts,
       row_number() OVER (PARTITION BY browser_hash, window_start
                          ORDER BY ts, topic, "partition", "offset") AS view_count
FROM in_window
"""

_DEDUPED_CTE = DECODED_CTE + """,
bucketed AS (
    SELECT *, ts - to_microseconds(epoch_us(ts) % 5000000) AS bucket_start FROM views
),
deduped AS (
    SELECT topic, "partition", "offset", ts, product_id, browser_hash, bucket_start
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, browser_hash, bucket_start
                                       ORDER BY ts, topic, "partition", "offset") AS rn
          FROM bucketed)
    WHERE rn = 1
),
unique_views AS (
    SELECT product_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
           count(*) AS view_count
    FROM (SELECT product_id,
                 bucket_start - to_microseconds(epoch_us(bucket_start) % 15000000) AS window_start
          FROM deduped)
    GROUP BY ALL
)
"""

DEDUPED_VIEWS_SQL = "WITH " + _DEDUPED_CTE + "SELECT * FROM deduped"

UNIQUE_PRODUCT_VIEWS_SQL = "WITH " + _DEDUPED_CTE + "SELECT * FROM unique_views"

NAMED_UNIQUE_PRODUCT_VIEWS_SQL = "WITH " + _DEDUPED_CTE + "," + CATALOGUE_CTE + """
SELECT u.product_id, u.window_start, u.window_end, u.view_count, c.product_name
FROM unique_views u LEFT JOIN catalogue_latest c USING (product_id)
"""

DEDUPED_PRODUCT_VIEW_COUNTS_SQL = "WITH " + _DEDUPED_CTE + """
SELECT product_id, count(*) AS view_count FROM deduped WHERE product_id IS NOT NULL GROUP BY 1
"""

BROWSER_SESSIONS_SQL = "WITH " + DECODED_CTE + """,
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens
    FROM views WHERE browser_hash IS NOT NULL
    WINDOW w AS (PARTITION BY browser_hash ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY browser_hash ORDER BY ts
                                            ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT browser_hash, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS view_count, count(DISTINCT product_id) AS product_count
FROM numbered GROUP BY browser_hash, session
"""
