-- The 53 column assertions of the warehouse, one row per rule.
WITH rules AS (
SELECT 'stg_clinics' AS table_name, 'clinic_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT clinic_id FROM stg_clinics WHERE clinic_id IS NOT NULL GROUP BY clinic_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_clinics', 'clinic_id', 'not_null', (SELECT count(*) FROM stg_clinics WHERE clinic_id IS NULL)
UNION ALL
SELECT 'stg_doctors' AS table_name, 'doctor_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_doctors', 'doctor_id', 'not_null', (SELECT count(*) FROM stg_doctors WHERE doctor_id IS NULL)
UNION ALL
SELECT 'stg_patients' AS table_name, 'patient_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_patients', 'patient_id', 'not_null', (SELECT count(*) FROM stg_patients WHERE patient_id IS NULL)
UNION ALL
SELECT 'stg_treatments_catalog' AS table_name, 'treatment_code' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT treatment_code FROM stg_treatments_catalog WHERE treatment_code IS NOT NULL GROUP BY treatment_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_treatments_catalog', 'treatment_code', 'not_null', (SELECT count(*) FROM stg_treatments_catalog WHERE treatment_code IS NULL)
UNION ALL
SELECT 'stg_appointments' AS table_name, 'appointment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_id FROM stg_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_appointments', 'appointment_id', 'not_null', (SELECT count(*) FROM stg_appointments WHERE appointment_id IS NULL)
UNION ALL
SELECT 'stg_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_treatment_id FROM stg_appointment_treatments WHERE appointment_treatment_id IS NOT NULL GROUP BY appointment_treatment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_appointment_treatments', 'appointment_treatment_id', 'not_null', (SELECT count(*) FROM stg_appointment_treatments WHERE appointment_treatment_id IS NULL)
UNION ALL
SELECT 'stg_billing' AS table_name, 'billing_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT billing_id FROM stg_billing WHERE billing_id IS NOT NULL GROUP BY billing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_billing', 'billing_id', 'not_null', (SELECT count(*) FROM stg_billing WHERE billing_id IS NULL)
UNION ALL
SELECT 'int_clinics' AS table_name, 'clinic_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT clinic_id FROM int_clinics WHERE clinic_id IS NOT NULL GROUP BY clinic_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_clinics', 'clinic_id', 'not_null', (SELECT count(*) FROM int_clinics WHERE clinic_id IS NULL)
UNION ALL
SELECT 'int_doctors' AS table_name, 'doctor_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT doctor_id FROM int_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_doctors', 'doctor_id', 'not_null', (SELECT count(*) FROM int_doctors WHERE doctor_id IS NULL)
UNION ALL
SELECT 'int_patients' AS table_name, 'patient_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT patient_id FROM int_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_patients', 'patient_id', 'not_null', (SELECT count(*) FROM int_patients WHERE patient_id IS NULL)
UNION ALL
SELECT 'int_treatments_catalog' AS table_name, 'treatment_code' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT treatment_code FROM int_treatments_catalog WHERE treatment_code IS NOT NULL GROUP BY treatment_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_treatments_catalog', 'treatment_code', 'not_null', (SELECT count(*) FROM int_treatments_catalog WHERE treatment_code IS NULL)
UNION ALL
SELECT 'int_appointments' AS table_name, 'appointment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_id FROM int_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_appointments', 'appointment_id', 'not_null', (SELECT count(*) FROM int_appointments WHERE appointment_id IS NULL)
UNION ALL
SELECT 'int_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_treatment_id FROM int_appointment_treatments WHERE appointment_treatment_id IS NOT NULL GROUP BY appointment_treatment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_appointment_treatments', 'appointment_treatment_id', 'not_null', (SELECT count(*) FROM int_appointment_treatments WHERE appointment_treatment_id IS NULL)
UNION ALL
SELECT 'int_billing' AS table_name, 'billing_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT billing_id FROM int_billing WHERE billing_id IS NOT NULL GROUP BY billing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_billing', 'billing_id', 'not_null', (SELECT count(*) FROM int_billing WHERE billing_id IS NULL)
UNION ALL
SELECT 'dim_clinic' AS table_name, 'clinic_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT clinic_id FROM dim_clinic WHERE clinic_id IS NOT NULL GROUP BY clinic_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_clinic', 'clinic_id', 'not_null', (SELECT count(*) FROM dim_clinic WHERE clinic_id IS NULL)
UNION ALL
SELECT 'dim_doctor' AS table_name, 'doctor_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_doctor', 'doctor_id', 'not_null', (SELECT count(*) FROM dim_doctor WHERE doctor_id IS NULL)
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_patient', 'patient_id', 'not_null', (SELECT count(*) FROM dim_patient WHERE patient_id IS NULL)
UNION ALL
SELECT 'dim_treatment' AS table_name, 'treatment_code' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT treatment_code FROM dim_treatment WHERE treatment_code IS NOT NULL GROUP BY treatment_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_treatment', 'treatment_code', 'not_null', (SELECT count(*) FROM dim_treatment WHERE treatment_code IS NULL)
UNION ALL
SELECT 'dim_date' AS table_name, 'date_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_date', 'date_id', 'not_null', (SELECT count(*) FROM dim_date WHERE date_id IS NULL)
UNION ALL
SELECT 'dim_appointments' AS table_name, 'appointment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_id FROM dim_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_appointments', 'appointment_id', 'not_null', (SELECT count(*) FROM dim_appointments WHERE appointment_id IS NULL)
UNION ALL
SELECT 'fact_billing' AS table_name, 'billing_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT billing_id FROM fact_billing WHERE billing_id IS NOT NULL GROUP BY billing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_billing', 'billing_id', 'not_null', (SELECT count(*) FROM fact_billing WHERE billing_id IS NULL)
UNION ALL
SELECT 'fact_appointment_treatments' AS table_name, 'appointment_treatment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_treatment_id FROM fact_appointment_treatments WHERE appointment_treatment_id IS NOT NULL GROUP BY appointment_treatment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_appointment_treatments', 'appointment_treatment_id', 'not_null', (SELECT count(*) FROM fact_appointment_treatments WHERE appointment_treatment_id IS NULL)
UNION ALL
SELECT 'gold_financial_analytics' AS table_name, 'billing_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT billing_id FROM gold_financial_analytics WHERE billing_id IS NOT NULL GROUP BY billing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'gold_financial_analytics', 'billing_id', 'not_null', (SELECT count(*) FROM gold_financial_analytics WHERE billing_id IS NULL)
UNION ALL
SELECT 'gold_financial_analytics', 'doctor_id', 'not_null', (SELECT count(*) FROM gold_financial_analytics WHERE doctor_id IS NULL)
UNION ALL
SELECT 'gold_financial_analytics', 'total_amount', 'not_null', (SELECT count(*) FROM gold_financial_analytics WHERE total_amount IS NULL)
UNION ALL
SELECT 'gold_medical_performance' AS table_name, 'appointment_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT appointment_id FROM gold_medical_performance WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'gold_medical_performance', 'appointment_id', 'not_null', (SELECT count(*) FROM gold_medical_performance WHERE appointment_id IS NULL)
UNION ALL
SELECT 'gold_medical_performance', 'status', 'not_null', (SELECT count(*) FROM gold_medical_performance WHERE status IS NULL)
UNION ALL
SELECT 'gold_medical_performance', 'year', 'not_null', (SELECT count(*) FROM gold_medical_performance WHERE year IS NULL)
UNION ALL
SELECT 'gold_financial_analytics', 'revenue_source', 'accepted_values', (SELECT count(DISTINCT revenue_source) FROM gold_financial_analytics WHERE revenue_source NOT IN ('Insurance', 'Direct'))
)
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM rules
