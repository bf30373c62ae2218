"""DuckDB statements for the product count jobs, used by the tests to check the Spark plans."""

from .catalogue_sql import CATALOGUE_CTE
from .decode_sql import DECODED_CTE

PRODUCT_VIEW_COUNTS_SQL = "WITH " + DECODED_CTE + """
SELECT product_id, count(*) AS view_count FROM views WHERE product_id IS NOT NULL GROUP BY 1
"""

_CHANGELOG_CTE = DECODED_CTE + """,
changelog AS (
    SELECT product_id, topic, "partition", "offset", ts,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY ts, topic, "partition", "offset") AS view_count
    FROM views WHERE product_id IS NOT NULL
)
"""

PRODUCT_VIEW_COUNT_CHANGELOG_SQL = "WITH " + _CHANGELOG_CTE + "SELECT * FROM changelog"

NAMED_PRODUCT_COUNTS_SQL = "WITH " + DECODED_CTE + "," + CATALOGUE_CTE + """,
counts AS (SELECT product_id, count(*) AS view_count FROM views
           WHERE product_id IS NOT NULL GROUP BY 1)
SELECT c.product_id, n.product_name, c.view_count,
       'Product:' || coalesce(n.product_name, 'null') || '=' || c.view_count AS label
FROM counts c LEFT JOIN catalogue_latest n USING (product_id)
"""

NAMED_PRODUCT_COUNT_UPDATES_SQL = "WITH " + _CHANGELOG_CTE + "," + CATALOGUE_CTE + """,
versions AS (
    SELECT product_id, updated_at,
           arg_max(value, ("partition", "offset")) AS value
    FROM catalogue_keyed GROUP BY product_id, updated_at
)
SELECT c.product_id, c.topic, c."partition", c."offset", c.ts, c.view_count,
       decode(v.value) AS product_name,
       'Product:' || coalesce(decode(v.value), 'null') || '=' || c.view_count AS label
FROM changelog c ASOF LEFT JOIN versions v
  ON c.product_id = v.product_id AND c.ts >= v.updated_at
"""

PRODUCT_COUNT_SNAPSHOTS_SQL = "WITH " + DECODED_CTE + """,
bounds AS (
    SELECT (epoch_us(min("timestamp")) // 5000000 + 1) * 5000000 AS first_tick,
           (epoch_us(max("timestamp")) // 5000000) * 5000000 AS last_tick
    FROM log_records
),
buckets AS (
    SELECT product_id, (epoch_us(ts) // 5000000 + 1) * 5000000 AS bucket, count(*) AS n
    FROM views WHERE product_id IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT product_id, bucket,
           CAST(sum(n) OVER (PARTITION BY product_id ORDER BY bucket
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
               AS view_count,
           lead(bucket) OVER (PARTITION BY product_id ORDER BY bucket) AS next_bucket
    FROM buckets
),
ranges AS (
    SELECT product_id, view_count, greatest(bucket, first_tick) AS lo,
           least(coalesce(next_bucket - 5000000, last_tick), last_tick) AS hi
    FROM spans, bounds
),
ticks AS (
    SELECT product_id, view_count, unnest(generate_series(lo, hi, 5000000)) AS tick_us
    FROM ranges WHERE lo <= hi
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(tick_us) AS tick,
       product_id, view_count
FROM ticks
"""

COUNTER_TOPIC_RECORDS_SQL = "WITH snapshots AS (" + PRODUCT_COUNT_SNAPSHOTS_SQL + """)
SELECT unhex(lpad(hex(product_id), 16, '0')) AS key, unhex(lpad(hex(view_count), 16, '0')) AS value,
       'counter_topic' AS topic, tick AS "timestamp"
FROM snapshots
"""

PRODUCT_VIEW_RUNS_SQL = "WITH " + DECODED_CTE + """,
marked AS (
    SELECT *, row_number() OVER w AS n,
           row_number() OVER w = 1 OR browser_hash IS DISTINCT FROM lag(browser_hash) OVER w AS starts
    FROM views WHERE product_id IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY ts, topic, "partition", "offset")
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY product_id ORDER BY n) AS run FROM marked),
runs AS (SELECT product_id, run, count(*) AS size FROM numbered GROUP BY ALL)
SELECT product_id, CAST(sum(size) AS BIGINT) AS view_count, count(*) AS run_count,
       max(size) AS longest_run
FROM runs GROUP BY product_id
"""

COUNTS_ROUND_TRIP_SQL = PRODUCT_COUNT_SNAPSHOTS_SQL

BROWSER_PRODUCT_SEQUENCE_SQL = "WITH " + DECODED_CTE + """
SELECT browser_hash, list(product_id ORDER BY ts, topic, "partition", "offset") AS product_ids,
       count(*) AS view_count, min(ts) AS first_view_ts, max(ts) AS last_view_ts
FROM views WHERE browser_hash IS NOT NULL GROUP BY browser_hash
"""
