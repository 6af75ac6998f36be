SELECT * FROM int_clinics
