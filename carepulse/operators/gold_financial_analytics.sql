-- Wide invoice table, stamped with __RUN_TS__.
SELECT dd.year,
       dd.month,
       c.clinic_name,
       c.city AS clinic_city,
       d.doctor_id,
       d.first_name || ' ' || d.last_name AS doctor_name,
       f.billing_id,
       f.total_amount,
       f.insurance_amount,
       f.copay_amount,
       f.payment_method,
       CASE WHEN f.insurance_amount > 0 THEN 'Insurance' ELSE 'Direct' END AS revenue_source,
       __RUN_TS__ AS _updated_at
FROM fact_billing f
LEFT JOIN dim_clinic c ON f.clinic_id = c.clinic_id
LEFT JOIN dim_doctor d ON f.doctor_id = d.doctor_id
LEFT JOIN dim_date dd ON f.date_id = dd.date_id
