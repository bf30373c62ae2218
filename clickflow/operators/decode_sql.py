"""DuckDB statements that state what the decoding jobs return, written
independently of the Spark plans and used by the tests to check them.

Each statement reads the exported tables as views named after them
(``log_records``, ``product_records``, ...). Later statements reuse the common
table expressions defined here.
"""

# Records decoded by the payload rules, with their reject reason (null when
# they decode). ``decoded`` holds one row per distinct decoded record.
DECODED_CTE = """
decode_raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts, value,
           try(decode(value)) AS txt
    FROM log_records
),
decode_obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN CAST(txt AS JSON) END AS j
    FROM decode_raw
),
decode_fields AS (
    SELECT *,
           json_extract_string(j, '$.logger_name') AS logger_name,
           json_extract_string(j, '$.browserHash') AS browser_hash,
           json_type(j, '$.eventId') AS e_t, json_extract_string(j, '$.eventId') AS e_s,
           json_type(j, '$.productId') AS p_t, json_extract_string(j, '$.productId') AS p_s
    FROM decode_obj
),
decode_ids AS (
    SELECT *,
           CASE WHEN e_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e_s AS BIGINT)
                WHEN e_t = 'DOUBLE' THEN TRY_CAST(trunc(CAST(e_s AS DOUBLE)) AS BIGINT)
                WHEN e_t = 'VARCHAR' AND regexp_full_match(e_s, '[+-]?[0-9]+')
                     THEN TRY_CAST(e_s AS BIGINT) END AS event_id,
           CASE WHEN p_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p_s AS BIGINT)
                WHEN p_t = 'DOUBLE' THEN TRY_CAST(trunc(CAST(p_s AS DOUBLE)) AS BIGINT)
                WHEN p_t = 'VARCHAR' AND regexp_full_match(p_s, '[+-]?[0-9]+')
                     THEN TRY_CAST(p_s AS BIGINT) END AS product_id
    FROM decode_fields
),
decode_checked AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'unparseable'
                WHEN logger_name IS NULL THEN 'no_logger'
                WHEN (e_t IS NOT NULL AND e_t <> 'NULL' AND event_id IS NULL)
                  OR (p_t IS NOT NULL AND p_t <> 'NULL' AND product_id IS NULL) THEN 'bad_id'
           END AS reason
    FROM decode_ids
),
decoded AS (
    SELECT DISTINCT topic, "partition", "offset", ts, event_id, logger_name, product_id,
           browser_hash
    FROM decode_checked WHERE reason IS NULL
),
views AS (
    SELECT topic, "partition", "offset", ts, event_id, product_id, browser_hash
    FROM decoded WHERE contains(logger_name, 'ViewProductEvent')
),
verifications AS (
    SELECT topic, "partition", "offset", ts, event_id, browser_hash
    FROM decoded WHERE contains(logger_name, 'BrowserCaptchaVerified')
)
"""

DECODE_LOG_RECORDS_SQL = "WITH " + DECODED_CTE + "SELECT * FROM decoded"

REJECTED_LOG_RECORDS_SQL = "WITH " + DECODED_CTE + """
SELECT DISTINCT topic, "partition", "offset", ts, value, reason
FROM decode_checked WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = "WITH " + DECODED_CTE + """,
record_keys AS (SELECT DISTINCT topic, "partition", "offset", reason FROM decode_checked),
partition_sizes AS (
    SELECT topic, "partition", count(*) AS records FROM record_keys GROUP BY ALL
)
SELECT r.topic, r."partition", r.reason, count(*) AS rejected, p.records,
       min(r."offset") AS first_offset, max(r."offset") AS last_offset,
       count(*) / p.records AS share
FROM record_keys r JOIN partition_sizes p USING (topic, "partition")
WHERE r.reason IS NOT NULL
GROUP BY r.topic, r."partition", r.reason, p.records
"""

VIEW_EVENTS_SQL = "WITH " + DECODED_CTE + "SELECT * FROM views"

VERIFICATION_EVENTS_SQL = "WITH " + DECODED_CTE + "SELECT * FROM verifications"

ERROR_LEVEL_RECORDS_SQL = "WITH " + DECODED_CTE + """
SELECT DISTINCT topic, "partition", "offset", ts,
       json_extract_string(j, '$.logger_name') AS logger_name,
       json_extract_string(j, '$.message') AS message
FROM decode_obj
WHERE j IS NOT NULL AND json_extract_string(j, '$.level') = 'ERROR'
"""
