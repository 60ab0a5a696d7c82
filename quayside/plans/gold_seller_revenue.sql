-- Monthly revenue per seller and its change on the previous calendar month.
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
), si AS (
  WITH typed AS (
    SELECT order_id, order_item_id, product_id, seller_id,
           CASE WHEN regexp_matches(shipping_limit_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
           price, freight_value, prcs_d AS event_d
    FROM order_lines
  )
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, event_d ORDER BY
    product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST,
    price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), lines AS (
  SELECT * FROM si QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY event_d DESC) = 1
), monthly AS (
  SELECT l.seller_id, CAST(date_trunc('month', o.purchase_timestamp) AS DATE) AS month, count(*) AS line_count,
         coalesce(sum(l.price), 0.0) AS revenue
  FROM lines l JOIN so o ON l.order_id = o.order_id WHERE o.purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.seller_id, m.month, m.line_count, m.revenue, m.revenue - p.revenue AS revenue_change
FROM monthly m LEFT JOIN monthly p ON m.seller_id IS NOT DISTINCT FROM p.seller_id
  AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
