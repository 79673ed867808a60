-- Runs of days on which terms of several providers cover one plate.
WITH doubled AS (
    SELECT targa_hmac, day, count(DISTINCT tsp) AS providers
    FROM ${covered_days}
    WHERE targa_hmac IS NOT NULL
    GROUP BY ALL
    HAVING providers >= 2
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY targa_hmac ORDER BY day))::INTEGER AS run
    FROM doubled
)
SELECT targa_hmac, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       max(providers)::INTEGER AS max_providers
FROM runs
GROUP BY targa_hmac, run
