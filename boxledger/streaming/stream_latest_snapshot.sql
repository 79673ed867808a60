-- Each contract's newest valid snapshot.
SELECT $contract, di_datafile, di_run, di_filename, data_attivazione, km_tot::DOUBLE AS km_tot,
       data_fine_adesione, data_revoca, km_max_percorribili,
       min(di_datafile) OVER contract AS first_file_day, count(*) OVER contract AS n_rows
FROM ${counter_readings}
WINDOW contract AS (PARTITION BY $contract)
QUALIFY row_number() OVER (
    contract ORDER BY di_datafile DESC, di_run DESC, di_filename DESC, data_attivazione DESC,
                      km_tot DESC, data_fine_adesione DESC, data_revoca DESC,
                      km_max_percorribili DESC) = 1
