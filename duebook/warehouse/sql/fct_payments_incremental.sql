SELECT *, date_trunc('month', timestamp_utc)::DATE AS payment_month FROM fct_payments
