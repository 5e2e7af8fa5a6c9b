WITH main AS (
    SELECT customer_id, first(finding ORDER BY n DESC, finding) AS main_finding
    FROM (SELECT customer_id, finding, count(*) AS n FROM payments_inconsistent_with_terms GROUP BY ALL)
    GROUP BY customer_id
)
SELECT
    customer_id,
    count(*) AS judged_payments,
    count(finding) AS inconsistent_payments,
    count(DISTINCT loan_id) FILTER (finding IS NOT NULL) AS affected_loans,
    inconsistent_payments / judged_payments AS inconsistent_share,
    main_finding,
    max(timestamp_utc) FILTER (finding IS NOT NULL) AS last_inconsistent
FROM payment_findings
JOIN main USING (customer_id)
GROUP BY customer_id, main_finding
