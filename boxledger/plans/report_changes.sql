-- Contracts whose figures in the full report differ from those in the report of 2025-04-01.
WITH figures AS (
    SELECT run, $contract, totale_rinnovi AS rinnovi, totale_revoche AS revoche,
           sum(if(di_datafile < DATE '2025-04-01', diff_km_prev_day, 0)::DECIMAL(18, 2)) AS km
    FROM (
        SELECT 'old' AS run, * FROM ${lifecycle_report loaded_by=2025-04-01}
        UNION ALL SELECT 'new', * FROM ${lifecycle_report}
    )
    GROUP BY ALL
)
SELECT $contract,
       if(count(*) = 1, 'new', 'changed') AS change,
       max(rinnovi) FILTER (run = 'old') AS old_rinnovi,
       max(rinnovi) FILTER (run = 'new') AS new_rinnovi,
       max(revoche) FILTER (run = 'old') AS old_revoche,
       max(revoche) FILTER (run = 'new') AS new_revoche,
       max(km) FILTER (run = 'old')::DOUBLE AS old_km,
       max(km) FILTER (run = 'new')::DOUBLE AS new_km
FROM figures
GROUP BY $contract
HAVING count(*) = 1 OR count(DISTINCT (rinnovi, revoche, km)) = 2
