SELECT clinic_id, clinic_name, city, director_name, opened_date, is_active FROM stg_clinics
