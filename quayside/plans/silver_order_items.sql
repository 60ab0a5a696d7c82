-- Order lines deduplicated within each bronze day; shipping limit parsed strictly.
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
