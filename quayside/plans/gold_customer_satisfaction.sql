-- Reviews of delivered orders by purchase month and on-time delivery: count and mean score.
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
), sr AS (
  WITH best AS (
    SELECT * FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id, prcs_d ORDER BY
      review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST,
      review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
      review_creation_date DESC NULLS LAST) = 1
  )
  SELECT review_id, order_id, review_score AS score, review_comment_message AS comment_message,
    CASE WHEN regexp_matches(review_creation_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS creation_date,
    CASE WHEN regexp_matches(review_answer_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answer_timestamp,
    prcs_d AS event_d
  FROM best
), cur AS (
  SELECT * FROM sr QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY event_d DESC) = 1
)
SELECT CAST(date_trunc('month', o.purchase_timestamp) AS DATE) AS month,
       o.delivered_customer_timestamp <= o.estimated_delivery_timestamp AS on_time,
       count(*) AS review_count, avg(r.score) AS avg_score
FROM cur r JOIN so o ON r.order_id = o.order_id
WHERE o.status = 'Delivered' AND o.purchase_timestamp IS NOT NULL AND o.delivered_customer_timestamp IS NOT NULL
  AND o.estimated_delivery_timestamp IS NOT NULL
GROUP BY 1, 2
