-- The distance ledger with only real revocations left, and the earliest join days.
SELECT COLUMNS('^(targa|categoria|tipo|alimentazione|classe|tsp|data_[^o])'),
       km_max_percorribili, soglia, COLUMNS('^km_a.*')::DOUBLE AS "\0",
       COLUMNS('^di_'), data_oggi, COLUMNS('^(km_tot|diff_km).*')::DOUBLE AS "\0"
FROM ${event_rows}
