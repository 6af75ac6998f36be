-- Wide treatment table, stamped with __RUN_TS__.
SELECT dd.year,
       dd.month,
       c.clinic_name,
       c.city AS clinic_city,
       d.doctor_id,
       d.first_name || ' ' || d.last_name AS doctor_name,
       d.specialty AS doctor_specialty,
       f.appointment_treatment_id,
       f.appointment_id,
       f.treatment_code,
       t.treatment_name,
       t.specialty AS treatment_specialty,
       t.base_price,
       t.duration_minutes,
       f.actual_price,
       __RUN_TS__ AS _updated_at
FROM fact_appointment_treatments f
LEFT JOIN dim_clinic c ON f.clinic_id = c.clinic_id
LEFT JOIN dim_doctor d ON f.doctor_id = d.doctor_id
LEFT JOIN dim_treatment t ON f.treatment_code = t.treatment_code
LEFT JOIN dim_date dd ON f.date_id = dd.date_id
