-- Runs of a term's reported days with one reading that span 30 days or more.
WITH days AS (
    SELECT $term, di_datafile, max(km_tot) AS reading, count(data_revoca) AS revocations
    FROM ${counter_readings}
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY $term ORDER BY di_datafile)
              - row_number() OVER (PARTITION BY $term, reading ORDER BY di_datafile) AS run
    FROM days
)
SELECT $term, min(di_datafile) AS first_day, max(di_datafile) AS last_day,
       reading::DOUBLE AS km_tot, count(*)::INTEGER AS days_reported,
       sum(revocations) > 0 AS revocation_seen
FROM runs
GROUP BY $term, reading, run
HAVING last_day - first_day >= 30
