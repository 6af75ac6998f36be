-- Wide appointment table of every status, stamped with __RUN_TS__.
SELECT dd.date_id,
       dd.year,
       dd.month,
       a.clinic_name,
       a.clinic_city,
       a.doctor_name,
       a.doctor_specialty,
       a.appointment_id,
       a.status,
       a.appointment_type,
       __RUN_TS__ AS _updated_at
FROM dim_appointments a
LEFT JOIN dim_date dd ON a.date_id = dd.date_id
