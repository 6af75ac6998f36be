-- Once every row has arrived, the continuously staged table equals batch staging.
SELECT * FROM stg_appointments
