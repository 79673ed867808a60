-- Every snapshot with its counters as numbers.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_|km_max|soglia)'),
       coalesce(TRY_CAST(regexp_extract(
           replace(trim(COLUMNS('^a[12]_.*'), ' '), ',', '.'),
           '$plain_decimal') AS DECIMAL(14, 2)), 0)::DOUBLE AS "\0",
       COLUMNS('^di_')
FROM box_snapshots
