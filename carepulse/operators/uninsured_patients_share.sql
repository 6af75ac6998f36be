-- Patient rows by insurance state, with each share of all rows.
WITH agg AS (
    SELECT CASE WHEN insurance_company IS NULL THEN 'null'
                WHEN insurance_company = '' THEN 'empty'
                WHEN insurance_company = 'N/A' THEN 'na'
                ELSE 'insured' END AS state,
           count(*) AS rows
    FROM stg_patients
    GROUP BY 1
)
SELECT state, CAST(rows AS BIGINT) AS rows,
       CAST((20000 * rows + sum(rows) OVER ()) // (2 * sum(rows) OVER ()) AS DOUBLE) / 100 AS pct
FROM agg
