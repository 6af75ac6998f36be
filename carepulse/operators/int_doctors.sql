SELECT doctor_id, primary_clinic_id, first_name, last_name, specialty, contract_type, hire_date, is_active
FROM stg_doctors
