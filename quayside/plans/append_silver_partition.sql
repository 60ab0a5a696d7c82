-- Every payment row, appended day by day.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, prcs_d FROM order_payments
