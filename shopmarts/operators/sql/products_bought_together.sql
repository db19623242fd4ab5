-- Each basket as the list of its products; pairs come from unnesting the list twice.
WITH baskets AS (
    SELECT order_id, list(DISTINCT product_id) AS held FROM stg_order_items
    WHERE order_id IN (SELECT order_id FROM fct_orders WHERE is_valid_sale) GROUP BY order_id
), popularity AS (
    SELECT product, count(*) AS n FROM (SELECT unnest(held) AS product FROM baskets) GROUP BY product
), pairs AS (
    SELECT a, b, count(*) AS n
    FROM (SELECT a, unnest(held) AS b FROM (SELECT held, unnest(held) AS a FROM baskets)) WHERE a < b GROUP BY a, b
)
SELECT a AS product_a, b AS product_b, pairs.n AS baskets_together,
       pairs.n::DOUBLE * (SELECT count(*) FROM baskets) / (pa.n::DOUBLE * pb.n) AS lift
FROM pairs JOIN popularity pa ON pa.product = a JOIN popularity pb ON pb.product = b
