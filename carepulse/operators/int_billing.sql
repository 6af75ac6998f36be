SELECT billing_id, appointment_id, total_amount, insurance_covered, patient_copay,
       billing_date, payment_status, payment_method
FROM stg_billing
