-- Ten rows per ledger row: what each counter adds.
SELECT $vehicle, date_trunc('month', di_datafile)::DATE AS month_start,
       split_part(counter, '_', 2) AS area,
       split_part(counter, '_', 3) AS road,
       if(road = 'e', 'none', split_part(counter, '_', 4)) AS band,
       CASE WHEN change > 0
            THEN km - lag(km, 1, 0) OVER (PARTITION BY $vehicle, counter ORDER BY place)
            WHEN change < -100 THEN km
            ELSE 0 END AS step
FROM ${ledger_rows} UNPIVOT (km FOR counter IN (COLUMNS('^km_a[12]_')))
