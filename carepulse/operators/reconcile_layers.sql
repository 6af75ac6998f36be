-- Rows and money totals per table along each lineage chain.
SELECT 'stg_billing' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount_total FROM stg_billing
UNION ALL SELECT 'int_billing', CAST(count(*) AS BIGINT), CAST(sum(total_amount) AS DECIMAL(20,2)) FROM int_billing
UNION ALL SELECT 'fact_billing', CAST(count(*) AS BIGINT), CAST(sum(total_amount) AS DECIMAL(20,2)) FROM fact_billing
UNION ALL SELECT 'gold_financial_analytics', CAST(count(*) AS BIGINT), CAST(sum(total_amount) AS DECIMAL(20,2)) FROM gold_financial_analytics
UNION ALL SELECT 'stg_appointment_treatments', CAST(count(*) AS BIGINT), CAST(sum(actual_price) AS DECIMAL(20,2)) FROM stg_appointment_treatments
UNION ALL SELECT 'int_appointment_treatments', CAST(count(*) AS BIGINT), CAST(sum(actual_price) AS DECIMAL(20,2)) FROM int_appointment_treatments
UNION ALL SELECT 'fact_appointment_treatments', CAST(count(*) AS BIGINT), CAST(sum(actual_price) AS DECIMAL(20,2)) FROM fact_appointment_treatments
UNION ALL SELECT 'stg_appointments', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(20,2)) FROM stg_appointments
UNION ALL SELECT 'int_appointments', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(20,2)) FROM int_appointments
UNION ALL SELECT 'dim_appointments', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(20,2)) FROM dim_appointments
UNION ALL SELECT 'gold_medical_performance', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(20,2)) FROM gold_medical_performance
