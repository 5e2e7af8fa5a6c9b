SELECT payment_id, ledger.customer_id, paid_on AS payment_date, h.* EXCLUDE (customer_id, valid_to)
FROM ledger
LEFT JOIN borrower_history AS h
    ON h.customer_id = ledger.customer_id
    AND valid_from <= paid_on
    AND paid_on < coalesce(valid_to, 'infinity'::DATE)
