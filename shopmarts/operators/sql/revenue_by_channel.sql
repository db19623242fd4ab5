SELECT channel, CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS revenue
FROM fct_orders
GROUP BY channel
ORDER BY revenue DESC NULLS LAST, channel ASC NULLS LAST
