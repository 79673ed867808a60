-- Readings with the distance since the previous one and the running distance.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_[^o])'),
       km_max_percorribili, soglia, COLUMNS('^km_a.*')::DOUBLE AS "\0",
       COLUMNS('^di_'), data_oggi, COLUMNS('^(km_tot|diff_km).*')::DOUBLE AS "\0"
FROM ${ledger_rows}
