SELECT * FROM fct_payments WHERE customer_id IS NULL
