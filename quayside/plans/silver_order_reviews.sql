-- Latest answer per review and order within each bronze day; review fields renamed and parsed.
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
