-- One row per customer. Only valid orders matter: others have no net revenue.
-- The average is worked out in whole cents, half a cent away from zero.
WITH sales AS (
    SELECT customer_id, order_date, (100 * net_revenue)::HUGEINT AS cents
    FROM fct_orders WHERE is_valid_sale
), per_customer AS (
    SELECT d.customer_id, d.email, d.country, d.segment, count(s.cents) AS n,
           ifnull(sum(s.cents), 0)::HUGEINT AS cents, min(s.order_date) AS earliest, max(s.order_date) AS latest
    FROM dim_customers d LEFT JOIN sales s USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, email, country, segment, n AS valid_orders,
       (cents::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS lifetime_revenue,
       (if(n = 0, NULL, sign(cents) * ((2 * abs(cents) + n) // (2 * greatest(n, 1))))::DECIMAL(14, 0) * 0.01)::DECIMAL(12, 2)
           AS avg_order_value,
       earliest AS first_order_date, latest AS last_order_date
FROM per_customer
