-- One row per vehicle and file day, with that day's distance.
SELECT $vehicle, di_datafile, sum(diff_km_prev_day) AS km_day,
       di_datafile - lag(di_datafile) OVER (PARTITION BY $vehicle ORDER BY di_datafile)
           AS days_covered
FROM ${ledger_rows}
GROUP BY $vehicle, di_datafile
