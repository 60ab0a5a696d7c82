-- Type-1 customer dimension: per customer the row of its latest load, then latest stamp.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       upper(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS state,
       _created_dttm AS created_date_time, CAST(_created_dttm AS DATE) AS event_d
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prcs_d DESC, _created_dttm DESC,
  customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC) = 1
