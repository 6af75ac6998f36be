SELECT a.appointment_id,
       a.scheduled_date AS date_id,
       a.scheduled_time,
       a.status,
       a.appointment_type,
       c.clinic_name,
       c.city AS clinic_city,
       d.first_name || ' ' || d.last_name AS doctor_name,
       d.specialty AS doctor_specialty
FROM int_appointments a
LEFT JOIN int_clinics c ON a.clinic_id = c.clinic_id
LEFT JOIN int_doctors d ON a.doctor_id = d.doctor_id
