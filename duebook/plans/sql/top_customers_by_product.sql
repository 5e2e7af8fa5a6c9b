WITH exposures AS (
    SELECT
        product_type,
        customer_id,
        count(*) AS loans,
        round(sum(principal_amount::VARCHAR::DECIMAL(38, 10)), 2)::DOUBLE AS exposure,
        sum(principal_amount) / sum(sum(principal_amount)) OVER (PARTITION BY product_type)
            AS product_share
    FROM dim_loans
    WHERE status IN ('active', 'default') AND principal_amount > 0
    GROUP BY product_type, customer_id
)
SELECT
    product_type,
    row_number() OVER (PARTITION BY product_type ORDER BY exposure DESC, customer_id)::INTEGER
        AS customer_rank,
    * EXCLUDE (product_type)
FROM exposures
WHERE customer_id IS NOT NULL
QUALIFY customer_rank <= 10
