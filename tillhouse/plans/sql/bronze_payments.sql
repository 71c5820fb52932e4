SELECT cell(order_id) AS order_id,
       payment_sequential,
       cell(payment_type) AS payment_type,
       payment_installments,
       cell(payment_value) AS payment_value,
       export_no
FROM raw_payments
