-- Rows per model of a full warehouse build.
SELECT 'staging' AS layer, 'stg_clinics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_clinics
UNION ALL
SELECT 'staging' AS layer, 'stg_doctors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_doctors
UNION ALL
SELECT 'staging' AS layer, 'stg_patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_patients
UNION ALL
SELECT 'staging' AS layer, 'stg_treatments_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_treatments_catalog
UNION ALL
SELECT 'staging' AS layer, 'stg_appointments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_appointments
UNION ALL
SELECT 'staging' AS layer, 'stg_appointment_treatments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_appointment_treatments
UNION ALL
SELECT 'staging' AS layer, 'stg_billing' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_billing
UNION ALL
SELECT 'intermediate' AS layer, 'int_clinics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_clinics
UNION ALL
SELECT 'intermediate' AS layer, 'int_doctors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_doctors
UNION ALL
SELECT 'intermediate' AS layer, 'int_patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_patients
UNION ALL
SELECT 'intermediate' AS layer, 'int_treatments_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_treatments_catalog
UNION ALL
SELECT 'intermediate' AS layer, 'int_appointments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_appointments
UNION ALL
SELECT 'intermediate' AS layer, 'int_appointment_treatments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_appointment_treatments
UNION ALL
SELECT 'intermediate' AS layer, 'int_billing' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM int_billing
UNION ALL
SELECT 'marts' AS layer, 'dim_clinic' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_clinic
UNION ALL
SELECT 'marts' AS layer, 'dim_doctor' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_doctor
UNION ALL
SELECT 'marts' AS layer, 'dim_patient' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_patient
UNION ALL
SELECT 'marts' AS layer, 'dim_treatment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_treatment
UNION ALL
SELECT 'marts' AS layer, 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL
SELECT 'marts' AS layer, 'dim_appointments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_appointments
UNION ALL
SELECT 'marts' AS layer, 'fact_billing' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_billing
UNION ALL
SELECT 'marts' AS layer, 'fact_appointment_treatments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_appointment_treatments
UNION ALL
SELECT 'gold' AS layer, 'gold_financial_analytics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_financial_analytics
UNION ALL
SELECT 'gold' AS layer, 'gold_medical_performance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_medical_performance
