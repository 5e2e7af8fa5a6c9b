WITH first_late AS (
    SELECT loan_id, min(month_end) AS late_since
    FROM loan_month_arrears
    WHERE days_past_due > 30
    GROUP BY loan_id
)
SELECT
    product_type,
    date_trunc('quarter', origination_date)::DATE AS vintage,
    date_diff('month', origination_date, month_end)::INTEGER AS months_on_book,
    count(*) AS observed_loans,
    count(*) FILTER (late_since <= month_end) AS ever_delinquent_loans,
    ever_delinquent_loans / observed_loans AS ever_delinquent_share
FROM loan_month_arrears
JOIN dim_loans USING (loan_id, product_type)
LEFT JOIN first_late USING (loan_id)
GROUP BY 1, 2, 3
