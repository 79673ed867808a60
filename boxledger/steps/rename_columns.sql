-- Every snapshot with the prefix km_ on its counters.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_|km_max|soglia)'),
       COLUMNS('^a[12]_.*') AS "km_\0", COLUMNS('^di_')
FROM box_snapshots
