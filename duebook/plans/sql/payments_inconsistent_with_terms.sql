SELECT * FROM payment_findings WHERE finding IS NOT NULL
