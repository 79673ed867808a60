-- The five percent of each stratum's plates with the smallest tickets.
SELECT *, sha256('$run_date|' || targa_hmac) AS ticket,
       count(*) OVER stratum AS stratum_size,
       (stratum_size + 19) // 20 AS sample_size,
       stratum_size / sample_size AS weight
FROM (SELECT DISTINCT tsp, classe_ambientale, targa_hmac FROM ${clean_history})
WHERE targa_hmac IS NOT NULL
WINDOW stratum AS (PARTITION BY tsp, classe_ambientale)
QUALIFY row_number() OVER (stratum ORDER BY ticket) <= sample_size
