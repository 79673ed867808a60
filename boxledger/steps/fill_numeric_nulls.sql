-- Every snapshot with 0 for missing numbers.
SELECT * REPLACE (
           coalesce(km_max_percorribili, 0) AS km_max_percorribili,
           coalesce(soglia, 0) AS soglia,
           coalesce(di_run, 0) AS di_run)
FROM box_snapshots
