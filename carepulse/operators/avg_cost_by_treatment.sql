-- Unrounded mean line price per treatment code.
SELECT treatment_code,
       CASE WHEN count(actual_price) = 0 THEN NULL
            ELSE CAST(sum(actual_price) AS DOUBLE) / CAST(count(actual_price) AS DOUBLE) END AS avg_cost
FROM fact_appointment_treatments
GROUP BY treatment_code
