-- Line prices by the specialty of the appointment's doctor, every line paired with every
-- medical row of its appointment.
SELECT m.doctor_specialty,
       CAST(sum(f.actual_price) AS DOUBLE) / CAST(count(f.actual_price) AS DOUBLE) AS avg_treatment_cost,
       CAST(sum(f.actual_price) AS DECIMAL(20,2)) AS total_specialty_revenue
FROM fact_appointment_treatments f
JOIN gold_medical_performance m ON f.appointment_id = m.appointment_id
GROUP BY m.doctor_specialty
ORDER BY avg_treatment_cost DESC NULLS LAST
