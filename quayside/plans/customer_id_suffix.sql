-- Distinct customer ids with their last four characters.
SELECT DISTINCT customer_id, right(customer_id, 4) AS id_suffix FROM shop_customers
