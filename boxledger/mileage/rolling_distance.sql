-- Each vehicle's distance per reported day and over trailing periods.
SELECT $vehicle, di_datafile, km_day::DOUBLE AS km_day,
       (sum(km_day) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS km_7d,
       (sum(km_day) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE AS km_30d,
       (sum(km_day) OVER (by_day RANGE INTERVAL 364 DAYS PRECEDING))::DOUBLE AS km_365d,
       (count(*) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::INTEGER AS days_reported_30d
FROM ${vehicle_days}
WINDOW by_day AS (PARTITION BY $vehicle ORDER BY di_datafile)
