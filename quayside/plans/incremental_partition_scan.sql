-- The five oldest order partitions after the mark 2023-06-30, with row counts and the next mark.
WITH chosen AS (
  SELECT DISTINCT prcs_d FROM shop_orders WHERE strftime(prcs_d, '%Y-%m-%d') > '2023-06-30'
  ORDER BY prcs_d LIMIT 5
)
SELECT o.prcs_d, count(*) AS rows, (SELECT strftime(max(prcs_d), '%Y-%m-%d') FROM chosen) AS new_mark
FROM shop_orders o JOIN chosen c ON o.prcs_d = c.prcs_d GROUP BY o.prcs_d
