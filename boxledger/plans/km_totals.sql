-- Cleaned snapshots with numeric counters and totals.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_[^o])'),
       km_max_percorribili, soglia, COLUMNS('^km_a.*')::DOUBLE AS "\0",
       COLUMNS('^di_'), data_oggi, COLUMNS('^km_tot.*')::DOUBLE AS "\0"
FROM ${counter_readings}
