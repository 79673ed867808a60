-- The first row of each term that reaches 80 and 100 percent of its limit.
SELECT $term, level_pct, di_datafile AS reached_on, km_tot::DOUBLE AS km_tot,
       km_max_percorribili AS km_limit
FROM (SELECT *, unnest([80, 100]) AS level_pct FROM ${counter_readings}) r
WHERE km_limit > 0 AND r.km_tot * 100 >= km_limit::BIGINT * level_pct
QUALIFY row_number() OVER (PARTITION BY $term, level_pct ORDER BY reached_on, km_tot, km_limit) = 1
