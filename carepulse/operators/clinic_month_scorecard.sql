-- Revenue, invoices, appointments and completion rate per clinic name and month.
WITH f AS (
    SELECT clinic_name, year, month, sum(total_amount) AS revenue, count(*) AS invoices
    FROM gold_financial_analytics GROUP BY clinic_name, year, month
), m AS (
    SELECT clinic_name, year, month, count(*) AS appointments,
           count(*) FILTER (WHERE lower(status) = 'completed') AS completed
    FROM gold_medical_performance GROUP BY clinic_name, year, month
), joined AS (
    SELECT coalesce(f.clinic_name, m.clinic_name) AS clinic_name,
           coalesce(f.year, m.year) AS year,
           coalesce(f.month, m.month) AS month,
           f.revenue,
           coalesce(f.invoices, 0) AS invoices,
           coalesce(m.appointments, 0) AS appointments,
           coalesce(m.completed, 0) AS completed
    FROM f FULL OUTER JOIN m
      ON f.clinic_name IS NOT DISTINCT FROM m.clinic_name
     AND f.year IS NOT DISTINCT FROM m.year
     AND f.month IS NOT DISTINCT FROM m.month
)
SELECT clinic_name, year, month,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(invoices AS BIGINT) AS invoices,
       CAST(appointments AS BIGINT) AS appointments,
       CAST(completed AS BIGINT) AS completed,
       CASE WHEN appointments = 0 THEN NULL
            ELSE CAST((20000 * completed + appointments) // (2 * appointments) AS DOUBLE) / 100 END
           AS completion_rate_pct
FROM joined
