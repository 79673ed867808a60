-- Monthly distance fitted as vehicle level times month index, in ten iterations.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT [$vehicle] AS vehicle, date_trunc('month', di_datafile)::DATE AS month_start,
           sum(diff_km_prev_day) AS km
    FROM ${ledger_rows}
    GROUP BY ALL
    HAVING km > 0 AND km <= 10000
), fits(iteration, month_start, month_index) AS (
    SELECT DISTINCT 0, month_start, 1::DOUBLE FROM cells
    UNION ALL
    SELECT iteration + 1, month_start, sum(km)::DOUBLE / sum(level)
    FROM (
        SELECT *, (sum(km) OVER own)::DOUBLE / sum(month_index) OVER own AS level
        FROM cells JOIN fits USING (month_start)
        WHERE iteration < 10
        WINDOW own AS (PARTITION BY vehicle)
    )
    GROUP BY iteration, month_start
)
SELECT month_start, count(*) AS vehicles, sum(km)::DOUBLE AS km,
       month_index / avg(month_index) OVER () AS driving_index
FROM cells JOIN fits USING (month_start)
WHERE iteration = 10
GROUP BY month_start, month_index
