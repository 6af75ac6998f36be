SELECT appointment_treatment_id, appointment_id, treatment_code, actual_price FROM stg_appointment_treatments
