-- Patient dimension; age is counted at __AS_OF__.
SELECT patient_id,
       first_name || ' ' || last_name AS full_name,
       gender,
       birth_date,
       CAST(year(__AS_OF__) - year(birth_date) AS BIGINT) AS age,
       city,
       insurance_company,
       registration_date
FROM int_patients
