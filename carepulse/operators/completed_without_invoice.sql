-- Completed appointments that no invoice refers to.
SELECT DISTINCT a.appointment_id
FROM stg_appointments a
WHERE a.status = 'completed' AND a.appointment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_billing b WHERE b.appointment_id = a.appointment_id)
