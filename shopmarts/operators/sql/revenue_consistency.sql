SELECT
    (SELECT CAST(COALESCE(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM fct_orders) AS fact_revenue,
    (SELECT CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18, 2)) FROM daily_revenue) AS daily_total,
    (SELECT CAST(COALESCE(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM fct_orders) AS channel_total,
    (SELECT CAST(COALESCE(sum(lifetime_revenue), 0) AS DECIMAL(18, 2)) FROM customer_lifetime_value)
        AS lifetime_total,
    (SELECT CAST(COALESCE(sum(net_revenue), 0) AS DECIMAL(18, 2)) FROM fct_orders AS f
     WHERE NOT EXISTS (SELECT 1 FROM dim_customers AS c WHERE c.customer_id = f.customer_id))
        AS unknown_customer_revenue
