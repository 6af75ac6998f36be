SELECT patient_id, first_name, last_name, birth_date, gender, city, phone, email,
       insurance_company, insurance_number, registration_date, primary_clinic_id
FROM stg_patients
