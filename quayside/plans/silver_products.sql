-- Type-1 product dimension: per product the row of its latest load, then latest stamp.
SELECT product_id, trim(product_category_name, ' ') AS category,
       CAST(product_name_lenght AS INTEGER) AS name_length,
       CAST(product_description_lenght AS INTEGER) AS description_length,
       CAST(product_photos_qty AS INTEGER) AS number_of_photos,
       product_weight_g AS weight, product_length_cm AS length, product_height_cm AS height,
       product_width_cm AS width, _created_dttm AS created_date_time, CAST(_created_dttm AS DATE) AS event_d
FROM shop_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY prcs_d DESC, _created_dttm DESC,
  product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_weight_g DESC NULLS LAST) = 1
