SELECT appointment_id, patient_id, doctor_id, clinic_id, scheduled_date, scheduled_time, status, appointment_type
FROM stg_appointments
