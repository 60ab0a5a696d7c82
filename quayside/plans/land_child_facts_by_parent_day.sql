-- Order lines landed once per distinct purchase day of their parent order.
WITH parents AS (
  SELECT DISTINCT order_id, CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS prcs_d
  FROM shop_orders
  WHERE regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND order_id IS NOT NULL
)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value, p.prcs_d
FROM order_lines l JOIN parents p ON l.order_id = p.order_id
