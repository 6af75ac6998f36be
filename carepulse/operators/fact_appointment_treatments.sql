SELECT t.appointment_treatment_id,
       t.appointment_id,
       t.treatment_code,
       a.patient_id,
       a.doctor_id,
       a.clinic_id,
       a.scheduled_date AS date_id,
       t.actual_price
FROM int_appointment_treatments t
LEFT JOIN int_appointments a ON t.appointment_id = a.appointment_id
