SELECT b.billing_id,
       b.appointment_id,
       a.patient_id,
       a.doctor_id,
       a.clinic_id,
       a.scheduled_date AS date_id,
       b.total_amount,
       b.insurance_covered AS insurance_amount,
       b.patient_copay AS copay_amount,
       b.payment_method
FROM int_billing b
LEFT JOIN int_appointments a ON b.appointment_id = a.appointment_id
