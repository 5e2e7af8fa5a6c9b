SELECT loan_id, product_type, payments, max_gap_days, (max_gap_days > 60) IS TRUE AS is_delinquent_30
FROM (SELECT loan_id, product_type, max(days_since_prev) AS max_gap_days FROM payment_gaps GROUP BY ALL)
JOIN (SELECT loan_id, count(*) AS payments FROM fct_payments GROUP BY ALL) USING (loan_id)
