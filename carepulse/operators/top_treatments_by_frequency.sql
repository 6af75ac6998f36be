-- The five active treatment names performed most often.
WITH agg AS (
    SELECT d.treatment_name,
           count(f.appointment_treatment_id) AS frequency,
           sum(f.actual_price) AS total,
           count(f.actual_price) AS priced
    FROM fact_appointment_treatments f
    JOIN dim_treatment d ON f.treatment_code = d.treatment_code
    GROUP BY d.treatment_name
)
SELECT treatment_name,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(total AS DECIMAL(20,2)) AS total_billed,
       CASE WHEN priced = 0 OR total IS NULL THEN NULL
            ELSE sign(total) * CAST((200 * abs(CAST(total * 100 AS HUGEINT)) + 100 * priced)
                                    // (200 * priced) AS DOUBLE) / 100 END AS avg_price
FROM agg
ORDER BY frequency DESC, treatment_name ASC NULLS LAST
LIMIT 5
