WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, payment_method_type, payment_bank, payment_last_four
    FROM fct_payments
    WHERE customer_id IS NOT NULL
      AND payment_method_type <> '' AND payment_bank <> '' AND payment_last_four <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT one.customer_id, other.customer_id AS partner
    FROM uses AS one
    JOIN uses AS other USING (payment_method_type, payment_bank, payment_last_four)
), reachable AS (
    SELECT customer_id, customer_id AS origin FROM dim_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (customer_id) WHERE origin < partner
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_customers,
    sum(loans) OVER (PARTITION BY group_id)::BIGINT AS group_loans
FROM members
JOIN (SELECT customer_id, count(*) AS loans FROM dim_loans GROUP BY ALL) USING (customer_id)
