-- reading loan_file_records as raw_loans
-- reading payment_file_records as raw_payments
WITH loan_places AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS loan_line FROM loan_csv_lines
), payment_places AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS place FROM payment_json_lines
), placed AS (
    SELECT * FROM judged_payments JOIN payment_places USING (line_no)
), gaps AS (
    SELECT
        place AS payment_line,
        payment_id,
        loan_id,
        lag(place) OVER in_time AS previous_line,
        timestamp_utc::DATE AS paid_on,
        (lag(timestamp_utc) OVER in_time)::DATE AS previous_on
    FROM placed
    WHERE reason IS NULL
    WINDOW in_time AS (PARTITION BY loan_id ORDER BY timestamp_utc NULLS LAST, payment_id NULLS LAST)
)
SELECT
    payment_line,
    gaps.payment_id,
    gaps.loan_id,
    product_type,
    (paid_on - previous_on)::INTEGER AS days_since_prev,
    loan_line,
    previous_line,
    count(dropped.place) AS dropped_lines,
    min(dropped.place) AS first_dropped_line
FROM gaps
JOIN judged_loans AS loans ON loans.loan_id = gaps.loan_id AND loans.reason IS NULL
JOIN loan_places ON loan_places.line_no = loans.line_no
LEFT JOIN placed AS dropped ON dropped.loan_id = gaps.loan_id AND dropped.reason IS NOT NULL
    AND dropped.timestamp_utc::DATE > previous_on AND dropped.timestamp_utc::DATE < paid_on
WHERE paid_on - previous_on > 60 AND status IN ('active', 'default', 'charged_off')
GROUP BY ALL
