-- Share of customers with two or more different valid orders, per signup month.
WITH per_customer AS (
    SELECT c.customer_id, date_trunc('month', c.signup_date)::DATE AS signup_month,
           count(DISTINCT o.order_id) FILTER (o.is_valid_sale) AS n
    FROM dim_customers c LEFT JOIN stg_orders o ON o.customer_id = c.customer_id
    GROUP BY ALL
)
SELECT signup_month, count(*) AS customers, count(*) FILTER (n >= 2) AS repeat_customers,
       repeat_customers / customers AS repeat_rate
FROM per_customer GROUP BY signup_month
