-- The newest customer extract landed as the snapshot of 2025-01-05 02:02:21.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       TIMESTAMP '2025-01-05 02:02:21' AS _created_dttm, DATE '2025-01-05' AS prcs_d
FROM shop_customers WHERE prcs_d = (SELECT max(prcs_d) FROM shop_customers)
