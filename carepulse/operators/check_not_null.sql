-- NULL rows of every column the warehouse asserts is never NULL.
SELECT 'stg_clinics' AS table_name, 'clinic_id' AS column_name, CAST(count(*) FILTER (WHERE clinic_id IS NULL) AS BIGINT) AS null_rows FROM stg_clinics
UNION ALL
SELECT 'stg_doctors' AS table_name, 'doctor_id' AS column_name, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_rows FROM stg_doctors
UNION ALL
SELECT 'stg_patients' AS table_name, 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM stg_patients
UNION ALL
SELECT 'stg_treatments_catalog' AS table_name, 'treatment_code' AS column_name, CAST(count(*) FILTER (WHERE treatment_code IS NULL) AS BIGINT) AS null_rows FROM stg_treatments_catalog
UNION ALL
SELECT 'stg_appointments' AS table_name, 'appointment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_rows FROM stg_appointments
UNION ALL
SELECT 'stg_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_treatment_id IS NULL) AS BIGINT) AS null_rows FROM stg_appointment_treatments
UNION ALL
SELECT 'stg_billing' AS table_name, 'billing_id' AS column_name, CAST(count(*) FILTER (WHERE billing_id IS NULL) AS BIGINT) AS null_rows FROM stg_billing
UNION ALL
SELECT 'int_clinics' AS table_name, 'clinic_id' AS column_name, CAST(count(*) FILTER (WHERE clinic_id IS NULL) AS BIGINT) AS null_rows FROM int_clinics
UNION ALL
SELECT 'int_doctors' AS table_name, 'doctor_id' AS column_name, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_rows FROM int_doctors
UNION ALL
SELECT 'int_patients' AS table_name, 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM int_patients
UNION ALL
SELECT 'int_treatments_catalog' AS table_name, 'treatment_code' AS column_name, CAST(count(*) FILTER (WHERE treatment_code IS NULL) AS BIGINT) AS null_rows FROM int_treatments_catalog
UNION ALL
SELECT 'int_appointments' AS table_name, 'appointment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_rows FROM int_appointments
UNION ALL
SELECT 'int_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_treatment_id IS NULL) AS BIGINT) AS null_rows FROM int_appointment_treatments
UNION ALL
SELECT 'int_billing' AS table_name, 'billing_id' AS column_name, CAST(count(*) FILTER (WHERE billing_id IS NULL) AS BIGINT) AS null_rows FROM int_billing
UNION ALL
SELECT 'dim_clinic' AS table_name, 'clinic_id' AS column_name, CAST(count(*) FILTER (WHERE clinic_id IS NULL) AS BIGINT) AS null_rows FROM dim_clinic
UNION ALL
SELECT 'dim_doctor' AS table_name, 'doctor_id' AS column_name, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_rows FROM dim_doctor
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM dim_patient
UNION ALL
SELECT 'dim_treatment' AS table_name, 'treatment_code' AS column_name, CAST(count(*) FILTER (WHERE treatment_code IS NULL) AS BIGINT) AS null_rows FROM dim_treatment
UNION ALL
SELECT 'dim_date' AS table_name, 'date_id' AS column_name, CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_appointments' AS table_name, 'appointment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_rows FROM dim_appointments
UNION ALL
SELECT 'fact_billing' AS table_name, 'billing_id' AS column_name, CAST(count(*) FILTER (WHERE billing_id IS NULL) AS BIGINT) AS null_rows FROM fact_billing
UNION ALL
SELECT 'fact_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_treatment_id IS NULL) AS BIGINT) AS null_rows FROM fact_appointment_treatments
UNION ALL
SELECT 'gold_financial_analytics' AS table_name, 'billing_id' AS column_name, CAST(count(*) FILTER (WHERE billing_id IS NULL) AS BIGINT) AS null_rows FROM gold_financial_analytics
UNION ALL
SELECT 'gold_medical_performance' AS table_name, 'appointment_id' AS column_name, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_rows FROM gold_medical_performance
UNION ALL
SELECT 'gold_financial_analytics' AS table_name, 'doctor_id' AS column_name, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_rows FROM gold_financial_analytics
UNION ALL
SELECT 'gold_financial_analytics' AS table_name, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_rows FROM gold_financial_analytics
UNION ALL
SELECT 'gold_medical_performance' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_rows FROM gold_medical_performance
UNION ALL
SELECT 'gold_medical_performance' AS table_name, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_rows FROM gold_medical_performance
