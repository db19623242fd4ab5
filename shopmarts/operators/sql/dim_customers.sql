-- The customer dimension.
SELECT customer_id, first_name, last_name, email, country, segment, signup_date
FROM stg_customers
