-- What each appointment was invoiced against the price of its treatments.
WITH invoiced AS (
    SELECT appointment_id, sum(coalesce(total_amount, 0)) AS billed
    FROM (SELECT DISTINCT appointment_id, billing_id, total_amount FROM stg_billing) b
    GROUP BY appointment_id
), done AS (
    SELECT appointment_id, sum(coalesce(actual_price, 0)) AS performed
    FROM (SELECT DISTINCT appointment_id, appointment_treatment_id, treatment_code, actual_price FROM stg_appointment_treatments) t
    GROUP BY appointment_id
), both_sides AS (
    SELECT coalesce(i.appointment_id, d.appointment_id) AS appointment_id, billed, performed,
           coalesce(billed, 0) - coalesce(performed, 0) AS difference
    FROM invoiced i FULL OUTER JOIN done d ON i.appointment_id IS NOT DISTINCT FROM d.appointment_id
)
SELECT appointment_id,
       CAST(billed AS DECIMAL(20,2)) AS billed,
       CAST(performed AS DECIMAL(20,2)) AS performed,
       CAST(difference AS DECIMAL(20,2)) AS difference,
       CASE WHEN billed IS NULL THEN 'unbilled' WHEN performed IS NULL THEN 'no_treatment'
            WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'under' ELSE 'over' END AS state
FROM both_sides
