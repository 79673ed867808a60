-- Each report's distance shared equally among the days that it covers.
SELECT classe_ambientale, di_datafile - days_back::INTEGER AS calendar_day,
       count(*) AS vehicles,
       count(*) FILTER (days_back > 0) AS vehicles_filled,
       fsum(km_day::DOUBLE / coalesce(days_covered, 1)) AS km
FROM (SELECT *, unnest(range(coalesce(days_covered, 1))) AS days_back FROM ${vehicle_days})
GROUP BY ALL
