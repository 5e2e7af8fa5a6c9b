WITH seen AS (
    SELECT origination_date AS day FROM stg_loans
    UNION ALL
    SELECT timestamp_utc::DATE FROM stg_payments
), days AS (
    SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS date FROM seen
)
SELECT
    replace(date::VARCHAR, '-', '')::INTEGER AS date_key,
    date,
    year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter,
    month(date)::INTEGER AS month,
    day(date)::INTEGER AS day,
    (isodow(date) % 7)::INTEGER AS day_of_week
FROM days
