-- Distance in renewed terms against that in the completed terms that follow them.
WITH terms AS (SELECT *, [$vehicle] AS vehicle FROM ${term_rows})
SELECT earlier.classe_ambientale, earlier.term_no,
       count(*) AS pairs,
       count(*) FILTER (later.km < earlier.km) AS drove_less,
       sum(earlier.km)::DOUBLE AS km_before,
       sum(later.km)::DOUBLE AS km_after,
       median((100 * (later.km - earlier.km))::DOUBLE) / 100 AS median_change_km
FROM terms earlier
JOIN terms later ON later.vehicle = earlier.vehicle AND later.term_no = earlier.term_no + 1
WHERE earlier.outcome = 'renewed'
  AND later.revoked_on IS NULL
  AND later.data_fine_adesione <= DATE '$run_date'
GROUP BY ALL
