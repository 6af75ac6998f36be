-- Child rows whose key finds no parent, per relationship, over the staged tables.
SELECT 'appointments.clinic_id' AS child, 'clinics' AS parent,
       CAST(count(*) FILTER (WHERE x.clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clinics y WHERE y.clinic_id = x.clinic_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.clinic_id IS NULL) AS BIGINT) AS null_keys
FROM stg_appointments x
UNION ALL
SELECT 'appointments.doctor_id' AS child, 'doctors' AS parent,
       CAST(count(*) FILTER (WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_doctors y WHERE y.doctor_id = x.doctor_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.doctor_id IS NULL) AS BIGINT) AS null_keys
FROM stg_appointments x
UNION ALL
SELECT 'appointments.patient_id' AS child, 'patients' AS parent,
       CAST(count(*) FILTER (WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients y WHERE y.patient_id = x.patient_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.patient_id IS NULL) AS BIGINT) AS null_keys
FROM stg_appointments x
UNION ALL
SELECT 'appointment_treatments.appointment_id' AS child, 'appointments' AS parent,
       CAST(count(*) FILTER (WHERE x.appointment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_appointments y WHERE y.appointment_id = x.appointment_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.appointment_id IS NULL) AS BIGINT) AS null_keys
FROM stg_appointment_treatments x
UNION ALL
SELECT 'appointment_treatments.treatment_code' AS child, 'treatments_catalog' AS parent,
       CAST(count(*) FILTER (WHERE x.treatment_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_treatments_catalog y WHERE y.treatment_code = x.treatment_code)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.treatment_code IS NULL) AS BIGINT) AS null_keys
FROM stg_appointment_treatments x
UNION ALL
SELECT 'billing.appointment_id' AS child, 'appointments' AS parent,
       CAST(count(*) FILTER (WHERE x.appointment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_appointments y WHERE y.appointment_id = x.appointment_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.appointment_id IS NULL) AS BIGINT) AS null_keys
FROM stg_billing x
UNION ALL
SELECT 'billing.patient_id' AS child, 'patients' AS parent,
       CAST(count(*) FILTER (WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients y WHERE y.patient_id = x.patient_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.patient_id IS NULL) AS BIGINT) AS null_keys
FROM stg_billing x
UNION ALL
SELECT 'patients.primary_clinic_id' AS child, 'clinics' AS parent,
       CAST(count(*) FILTER (WHERE x.primary_clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clinics y WHERE y.clinic_id = x.primary_clinic_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.primary_clinic_id IS NULL) AS BIGINT) AS null_keys
FROM stg_patients x
UNION ALL
SELECT 'doctors.primary_clinic_id' AS child, 'clinics' AS parent,
       CAST(count(*) FILTER (WHERE x.primary_clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clinics y WHERE y.clinic_id = x.primary_clinic_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE x.primary_clinic_id IS NULL) AS BIGINT) AS null_keys
FROM stg_doctors x
