SELECT * FROM dim_loans WHERE status IN ('active', 'default', 'charged_off')
