-- Values outside each enumeration's documented domain, with row counts.
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT 'gold_financial_analytics' AS table_name, 'revenue_source' AS column_name, revenue_source AS value
    FROM gold_financial_analytics WHERE revenue_source NOT IN ('Insurance', 'Direct')
    UNION ALL SELECT 'stg_appointments', 'status', status FROM stg_appointments
    WHERE status NOT IN ('completed', 'cancelled', 'scheduled', 'no_show')
    UNION ALL SELECT 'stg_appointments', 'appointment_type', appointment_type FROM stg_appointments
    WHERE appointment_type NOT IN ('first_visit', 'review', 'follow_up')
    UNION ALL SELECT 'stg_billing', 'payment_status', payment_status FROM stg_billing
    WHERE payment_status NOT IN ('paid', 'pending', 'overdue', 'cancelled')
    UNION ALL SELECT 'stg_billing', 'payment_method', payment_method FROM stg_billing
    WHERE payment_method NOT IN ('insurance', 'direct')
    UNION ALL SELECT 'stg_doctors', 'contract_type', contract_type FROM stg_doctors
    WHERE contract_type NOT IN ('employee', 'contractor')
    UNION ALL SELECT 'stg_patients', 'gender', gender FROM stg_patients
    WHERE gender NOT IN ('O', 'F', 'M')
) AS outside
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
