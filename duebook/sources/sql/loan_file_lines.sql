-- Every CSV line that is not skipped, with its fields and why it is malformed, if it is.
SELECT
    line_no,
    line_text,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields,
    CASE
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+')
            THEN 'broken_quoting'
        WHEN len(fields) <> 10 THEN 'field_count'
    END AS reason
FROM loan_csv_lines
WHERE NOT regexp_full_match(line_text, '[ \t]*')
  AND line_text <> 'loan_id,customer_id,product_type,principal_amount,interest_rate,term_months,'
      || 'origination_date,origination_channel,status,borrower_info'
