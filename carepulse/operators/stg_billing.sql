-- Staged invoices: decimal amounts, ISO billing date, status and method lower case.
SELECT billing_id,
       appointment_id,
       patient_id,
       CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
       CAST(insurance_covered AS DECIMAL(10,2)) AS insurance_covered,
       CAST(patient_copay AS DECIMAL(10,2)) AS patient_copay,
       CAST(billing_date AS DATE) AS billing_date,
       lower(trim(payment_status, __TRIM_CHARS__)) AS payment_status,
       lower(trim(payment_method, __TRIM_CHARS__)) AS payment_method
FROM billing
