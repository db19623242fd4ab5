SELECT customer_id, segment, lifetime_revenue
FROM customer_lifetime_value
ORDER BY lifetime_revenue DESC NULLS LAST, customer_id ASC
LIMIT 3
