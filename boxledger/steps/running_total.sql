-- Each reading with its step and the vehicle's running distance.
SELECT $vehicle, di_datafile, di_run, di_filename, data_attivazione, km_tot::DOUBLE AS km_tot,
       diff_km_prev_day::DOUBLE AS diff_km_prev_day, km_tot_cumulati::DOUBLE AS km_tot_cumulati
FROM ${ledger_rows}
