"""DuckDB statements for the catalogue jobs, used by the tests to check the Spark plans."""

# Catalogue records with an 8-byte key, the key read as a signed big-endian
# integer; ``catalogue_latest`` keeps the live products.
CATALOGUE_CTE = """
catalogue_keyed AS (
    SELECT CASE WHEN u >= 9223372036854775808
                THEN CAST(u - 9223372036854775808 AS BIGINT) + (-9223372036854775807 - 1)
                ELSE CAST(u AS BIGINT) END AS product_id,
           value, "timestamp" AS updated_at, "partition", "offset"
    FROM (SELECT CAST('0x' || hex(key) AS UBIGINT) AS u, value, "timestamp", "partition", "offset"
          FROM product_records WHERE octet_length(key) = 8)
),
catalogue_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY updated_at DESC, "partition" DESC, "offset" DESC) AS rn
    FROM catalogue_keyed
),
catalogue_latest AS (
    SELECT product_id, decode(value) AS product_name, updated_at
    FROM catalogue_ranked WHERE rn = 1 AND value IS NOT NULL
)
"""

CATALOGUE_LATEST_SQL = "WITH " + CATALOGUE_CTE + "SELECT * FROM catalogue_latest"

PUBLISHED_CATALOGUE_SQL = "WITH " + CATALOGUE_CTE + """
SELECT unhex(lpad(hex(product_id), 16, '0')) AS key, encode(product_name) AS value,
       'products' AS topic
FROM catalogue_latest
"""

CATALOGUE_HISTORY_SQL = "WITH " + CATALOGUE_CTE + """,
versions AS (
    SELECT product_id, updated_at, decode(value) AS product_name FROM catalogue_keyed
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at
                               ORDER BY "partition" DESC, "offset" DESC) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id ORDER BY updated_at)
),
periods AS (
    SELECT product_id, product_name, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
    FROM changes
)
SELECT * FROM periods WHERE product_name IS NOT NULL
"""
