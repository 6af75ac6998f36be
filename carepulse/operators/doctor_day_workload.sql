-- Visits, treatment minutes and the most visits at once per doctor and day.
WITH lengths AS (
    SELECT appointment_id, sum(duration_minutes) AS minutes
    FROM (SELECT DISTINCT appointment_id, appointment_treatment_id, treatment_code FROM stg_appointment_treatments) l
    JOIN stg_treatments_catalog USING (treatment_code)
    GROUP BY appointment_id
), visits AS (
    SELECT v.doctor_id, v.date, coalesce(minutes, 0) AS minutes,
           v.date + CAST(v.scheduled_time AS TIME) AS starts,
           v.date + CAST(v.scheduled_time AS TIME) + to_minutes(CAST(coalesce(minutes, 0) AS INTEGER)) AS ends
    FROM (SELECT DISTINCT appointment_id, doctor_id, scheduled_date AS date, scheduled_time
          FROM stg_appointments
          WHERE status = 'completed' AND doctor_id IS NOT NULL AND scheduled_date IS NOT NULL) v
    LEFT JOIN lengths USING (appointment_id)
), running AS (
    -- The number of visits only grows when one starts.
    SELECT a.doctor_id, a.date, a.starts, count(*) AS visits
    FROM (SELECT DISTINCT doctor_id, date, starts FROM visits WHERE minutes > 0) a
    JOIN visits b ON a.doctor_id = b.doctor_id AND a.date = b.date AND b.starts <= a.starts AND a.starts < b.ends
    GROUP BY a.doctor_id, a.date, a.starts
), peaks AS (
    SELECT doctor_id, date, max(visits) AS peak FROM running GROUP BY doctor_id, date
)
SELECT v.doctor_id, v.date, count(*) AS visits, CAST(sum(minutes) AS BIGINT) AS treatment_minutes,
       CAST(coalesce(any_value(peak), 0) AS BIGINT) AS peak_parallel
FROM visits v LEFT JOIN peaks p ON v.doctor_id = p.doctor_id AND v.date = p.date
GROUP BY v.doctor_id, v.date
