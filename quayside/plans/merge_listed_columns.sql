-- Products of the first load merged with the later loads: matched rows take the incoming
-- weight and stamp only, new products are inserted whole.
WITH cleaned AS (
  SELECT product_id, trim(product_category_name, ' ') AS category,
         CAST(product_name_lenght AS INTEGER) AS name_length,
         CAST(product_description_lenght AS INTEGER) AS description_length,
         CAST(product_photos_qty AS INTEGER) AS number_of_photos,
         product_weight_g AS weight, product_length_cm AS length, product_height_cm AS height,
         product_width_cm AS width, _created_dttm AS created_date_time, CAST(_created_dttm AS DATE) AS event_d,
         prcs_d
  FROM shop_products
), first_day AS (SELECT min(prcs_d) AS d FROM shop_products),
target AS (
  SELECT * FROM cleaned WHERE prcs_d = (SELECT d FROM first_day)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_date_time DESC, category DESC NULLS LAST, weight DESC NULLS LAST) = 1
), source AS (
  SELECT * FROM cleaned WHERE prcs_d > (SELECT d FROM first_day)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY prcs_d DESC, created_date_time DESC, category DESC NULLS LAST, weight DESC NULLS LAST) = 1
)
SELECT coalesce(t.product_id, s.product_id) AS product_id,
  CASE WHEN t.product_id IS NULL THEN s.category ELSE t.category END AS category,
  CASE WHEN t.product_id IS NULL THEN s.name_length ELSE t.name_length END AS name_length,
  CASE WHEN t.product_id IS NULL THEN s.description_length ELSE t.description_length END AS description_length,
  CASE WHEN t.product_id IS NULL THEN s.number_of_photos ELSE t.number_of_photos END AS number_of_photos,
  CASE WHEN s.product_id IS NULL THEN t.weight ELSE s.weight END AS weight,
  CASE WHEN t.product_id IS NULL THEN s.length ELSE t.length END AS length,
  CASE WHEN t.product_id IS NULL THEN s.height ELSE t.height END AS height,
  CASE WHEN t.product_id IS NULL THEN s.width ELSE t.width END AS width,
  CASE WHEN s.product_id IS NULL THEN t.created_date_time ELSE s.created_date_time END AS created_date_time,
  CASE WHEN t.product_id IS NULL THEN s.event_d ELSE t.event_d END AS event_d
FROM target t FULL OUTER JOIN source s ON t.product_id = s.product_id
