-- Payments deduplicated within each bronze day.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, prcs_d AS event_d
FROM order_payments
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential, prcs_d ORDER BY
  payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
