-- One row per distinct appointment date; Sunday is day 0.
SELECT date_id,
       CAST(year(date_id) AS BIGINT) AS year,
       CAST(month(date_id) AS BIGINT) AS month,
       CAST(day(date_id) AS BIGINT) AS day,
       CAST(dayofweek(date_id) AS BIGINT) AS day_of_week,
       coalesce(dayofweek(date_id) IN (0, 6), false) AS is_weekend
FROM (SELECT DISTINCT scheduled_date AS date_id FROM int_appointments) AS dates
ORDER BY date_id
