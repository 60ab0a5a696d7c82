-- Order-line partitions touched by the order rows landed 2024-03-01 .. 2024-03-07.
SELECT * FROM order_lines WHERE prcs_d IN (
  SELECT DISTINCT prcs_d FROM shop_orders WHERE prcs_d BETWEEN DATE '2024-03-01' AND DATE '2024-03-07')
