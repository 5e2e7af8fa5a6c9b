SELECT *, (origination_date + to_months(installment_no))::DATE AS due_date
FROM (SELECT *, unnest(generate_series(1, term_months))::INTEGER AS installment_no FROM loan_terms)
