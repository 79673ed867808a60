-- Emissions per month, area and emission class, step by step.
WITH steps AS (
    SELECT *, translate(trim(COLUMNS('^(categoria|alimentazione|classe|road)'), ' '), $capitals)
               AS "\1_code"
    FROM ${counter_steps}
), coded_factors AS (
    SELECT factor_id, nox_g_km, pm_g_km,
           translate(trim(COLUMNS('^(categoria|alimentazione|classe|road)'), ' '), $capitals)
               AS "\1_code"
    FROM emission_factors
), factors AS (
    SELECT * FROM coded_factors
    QUALIFY factor_id = max(factor_id) OVER (
        PARTITION BY categoria_code, alimentazione_code, classe_code, road_code)
)
SELECT month_start, area, classe_ambientale,
       sum(step)::DOUBLE AS km,
       sum(if(factor_id IS NULL, step, 0))::DOUBLE AS km_without_factor,
       coalesce(fsum(step * nox_g_km / 1000), 0) AS nox_kg,
       coalesce(fsum(step * pm_g_km / 1000), 0) AS pm_kg
FROM steps LEFT JOIN factors USING (categoria_code, alimentazione_code, classe_code, road_code)
GROUP BY ALL
