-- Appointments, completions, invoices, revenue and treatment lines per doctor id.
SELECT d.doctor_id,
       CAST((SELECT count(*) FROM stg_appointments a WHERE a.doctor_id = d.doctor_id) AS BIGINT) AS appointments,
       CAST((SELECT count(*) FROM stg_appointments a WHERE a.doctor_id = d.doctor_id AND a.status = 'completed') AS BIGINT) AS completed,
       CAST((SELECT count(*) FROM fact_billing f WHERE f.doctor_id = d.doctor_id) AS BIGINT) AS invoices,
       CAST((SELECT sum(total_amount) FROM fact_billing f WHERE f.doctor_id = d.doctor_id) AS DECIMAL(20,2)) AS revenue,
       CAST((SELECT count(*) FROM fact_appointment_treatments t WHERE t.doctor_id = d.doctor_id) AS BIGINT) AS treatment_lines
FROM stg_doctors d
