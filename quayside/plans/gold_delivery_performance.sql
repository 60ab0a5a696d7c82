-- Delivered orders by customer state and purchase month: count, mean days to deliver,
-- share delivered after the estimate.
WITH so AS (
  WITH ranked AS (
    SELECT *,
      coalesce(CASE lower(trim(order_status))
        WHEN 'created' THEN 6 WHEN 'approved' THEN 5 WHEN 'invoiced' THEN 4
        WHEN 'processing' THEN 3 WHEN 'shipped' THEN 2
        WHEN 'delivered' THEN 1 WHEN 'canceled' THEN 1 WHEN 'unavailable' THEN 1 END, 99) AS rnk
    FROM shop_orders WHERE prcs_d IS NOT NULL
  ), best AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rnk ASC,
      order_purchase_timestamp DESC NULLS LAST, prcs_d DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_approved_at DESC NULLS LAST,
      order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST) = 1
  )
  SELECT order_id, customer_id,
    (SELECT string_agg(upper(left(w, 1)) || lower(substr(w, 2)), ' ')
       FROM (SELECT unnest(string_split(trim(order_status), ' ')) AS w)) AS status,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_timestamp,
    CASE WHEN regexp_matches(order_delivered_carrier_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS delivered_carrier_timestamp,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_customer_timestamp,
    CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_delivery_timestamp,
    prcs_d
  FROM best
), sc AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
         upper(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS state,
         _created_dttm AS created_date_time, CAST(_created_dttm AS DATE) AS event_d
  FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prcs_d DESC, _created_dttm DESC,
    customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC) = 1
)
SELECT c.state, CAST(date_trunc('month', o.purchase_timestamp) AS DATE) AS month, count(*) AS delivered_orders,
       avg(epoch_us(o.delivered_customer_timestamp - o.purchase_timestamp) / 1e6 / 86400.0) AS avg_delivery_days,
       avg(CASE WHEN o.delivered_customer_timestamp > o.estimated_delivery_timestamp THEN 1.0 ELSE 0.0 END) AS late_share
FROM so o LEFT JOIN sc c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered' AND o.purchase_timestamp IS NOT NULL AND o.delivered_customer_timestamp IS NOT NULL
GROUP BY 1, 2
