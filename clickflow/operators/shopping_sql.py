"""DuckDB statements for the jobs across products, used by the tests to check the Spark plans."""

from .captcha_sql import CAPTCHA_ALERTS_LATEST_SQL
from .catalogue_sql import CATALOGUE_CTE
from .decode_sql import DECODED_CTE

PRODUCT_FUNNEL_SQL = "WITH " + DECODED_CTE + "," + CATALOGUE_CTE + """,
steps AS (
    SELECT product_id, browser_hash, logger_name, (ts, topic, "partition", "offset") AS place
    FROM decoded WHERE browser_hash IS NOT NULL
),
first_views AS (
    SELECT product_id, browser_hash, min(place) AS viewed FROM steps
    WHERE contains(logger_name, 'ViewProductEvent') AND product_id IS NOT NULL GROUP BY ALL
),
first_carts AS (
    SELECT product_id, browser_hash, min(s.place) AS carted
    FROM first_views f JOIN steps s USING (product_id, browser_hash)
    WHERE contains(s.logger_name, 'AddToCartEvent') AND s.place > f.viewed GROUP BY ALL
),
last_checkouts AS (
    SELECT browser_hash, max(place) AS checked_out FROM steps
    WHERE contains(logger_name, 'CheckoutStartedEvent') GROUP BY ALL
)
SELECT f.product_id, any_value(n.product_name) AS product_name, count(*) AS viewers,
       count(c.carted) AS carted, count_if(coalesce(o.checked_out > c.carted, false))::BIGINT AS checked_out
FROM first_views f LEFT JOIN first_carts c USING (product_id, browser_hash)
     LEFT JOIN last_checkouts o USING (browser_hash) LEFT JOIN catalogue_latest n USING (product_id)
GROUP BY f.product_id
"""

ALSO_VIEWED_PRODUCTS_SQL = "WITH suspects AS (" + CAPTCHA_ALERTS_LATEST_SQL + ")," + DECODED_CTE + "," + CATALOGUE_CTE + """,
visits AS (
    SELECT DISTINCT browser_hash, product_id, product_name
    FROM views JOIN catalogue_latest USING (product_id)
    WHERE browser_hash IS NOT NULL AND browser_hash NOT IN (SELECT browser_hash FROM suspects)
),
shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, b.product_name AS other_product_name,
           count(*) AS shared_browsers
    FROM visits a JOIN visits b ON a.browser_hash = b.browser_hash AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
                                           ORDER BY shared_browsers DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, other_product_name, shared_browsers
FROM shared QUALIFY rank <= 10
"""
