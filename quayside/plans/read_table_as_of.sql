-- The geolocation snapshot current at 2024-06-30 23:59:59.
SELECT * FROM zip_geolocation WHERE prcs_d = (
  SELECT max(prcs_d) FROM zip_geolocation WHERE prcs_d <= DATE '2024-06-30')
