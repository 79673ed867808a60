-- Every snapshot, valid or not, with numeric counters and their totals.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_[^o])'),
       km_max_percorribili, soglia, COLUMNS('^km_a.*')::DOUBLE AS "\0",
       COLUMNS('^di_'), COLUMNS('^km_tot.*')::DOUBLE AS "\0"
FROM (WITH uncounted AS ${stamp_run_date} FROM ${counter_totals})
