-- Rows, NULLs, empty strings and N/A values per column of every raw extract.
WITH raw_patients AS (SELECT NULLIF(COLUMNS(*), '\N') FROM patients)
SELECT 'clinics' AS table_name, 'clinic_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE clinic_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE clinic_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE clinic_id = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE name = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE city = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE address = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE address = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE phone = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE phone = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'director_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE director_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE director_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE director_name = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'opened_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE opened_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE opened_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE opened_date = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'clinics' AS table_name, 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE is_active = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE is_active = 'N/A') AS BIGINT) AS na_values FROM clinics
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE doctor_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE doctor_id = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE first_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE first_name = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE last_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE last_name = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'specialty' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE specialty = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE specialty = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'primary_clinic_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE primary_clinic_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE primary_clinic_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE primary_clinic_id = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'contract_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE contract_type = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE contract_type = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'hire_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE hire_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE hire_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE hire_date = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE is_active = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE is_active = 'N/A') AS BIGINT) AS na_values FROM doctors
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE patient_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE patient_id = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE first_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE first_name = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE last_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE last_name = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'birth_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE birth_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE birth_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE birth_date = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE gender = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE gender = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE city = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE phone = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE phone = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE email = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE email = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'insurance_company' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE insurance_company IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE insurance_company = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE insurance_company = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'insurance_number' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE insurance_number IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE insurance_number = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE insurance_number = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'registration_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE registration_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE registration_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE registration_date = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'patients' AS table_name, 'primary_clinic_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE primary_clinic_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE primary_clinic_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE primary_clinic_id = 'N/A') AS BIGINT) AS na_values FROM raw_patients
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'treatment_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE treatment_code IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE treatment_code = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE treatment_code = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'treatment_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE treatment_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE treatment_name = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE treatment_name = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'specialty' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE specialty = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE specialty = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'base_price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE base_price IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE base_price = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE base_price = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'duration_minutes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE duration_minutes IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE duration_minutes = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE duration_minutes = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'treatments_catalog' AS table_name, 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE is_active = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE is_active = 'N/A') AS BIGINT) AS na_values FROM treatments_catalog
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE appointment_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE appointment_id = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE patient_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE patient_id = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'doctor_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE doctor_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE doctor_id = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'clinic_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE clinic_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE clinic_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE clinic_id = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'scheduled_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE scheduled_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE scheduled_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE scheduled_date = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'scheduled_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE scheduled_time IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE scheduled_time = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE scheduled_time = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE status = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE status = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE appointment_type IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE appointment_type = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE appointment_type = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'doctor_specialty' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE doctor_specialty IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE doctor_specialty = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE doctor_specialty = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'clinic_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE clinic_city IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE clinic_city = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE clinic_city = 'N/A') AS BIGINT) AS na_values FROM appointments
UNION ALL
SELECT 'appointment_treatments' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE id = 'N/A') AS BIGINT) AS na_values FROM appointment_treatments
UNION ALL
SELECT 'appointment_treatments' AS table_name, 'appointment_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE appointment_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE appointment_id = 'N/A') AS BIGINT) AS na_values FROM appointment_treatments
UNION ALL
SELECT 'appointment_treatments' AS table_name, 'treatment_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE treatment_code IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE treatment_code = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE treatment_code = 'N/A') AS BIGINT) AS na_values FROM appointment_treatments
UNION ALL
SELECT 'appointment_treatments' AS table_name, 'actual_price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE actual_price IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE actual_price = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE actual_price = 'N/A') AS BIGINT) AS na_values FROM appointment_treatments
UNION ALL
SELECT 'appointment_treatments' AS table_name, 'notes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE notes = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE notes = 'N/A') AS BIGINT) AS na_values FROM appointment_treatments
UNION ALL
SELECT 'billing' AS table_name, 'billing_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE billing_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE billing_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE billing_id = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'appointment_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE appointment_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE appointment_id = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE patient_id = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE patient_id = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'total_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE total_amount = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE total_amount = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'insurance_covered' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE insurance_covered IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE insurance_covered = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE insurance_covered = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'patient_copay' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE patient_copay IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE patient_copay = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE patient_copay = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'billing_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE billing_date IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE billing_date = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE billing_date = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'payment_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE payment_status = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE payment_status = 'N/A') AS BIGINT) AS na_values FROM billing
UNION ALL
SELECT 'billing' AS table_name, 'payment_method' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE payment_method = '') AS BIGINT) AS empty_strings, CAST(count(*) FILTER (WHERE payment_method = 'N/A') AS BIGINT) AS na_values FROM billing
