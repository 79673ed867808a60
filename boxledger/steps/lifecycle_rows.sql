-- What the lifecycle rules use of each ledger row.
SELECT $contract, place AS position, di_datafile,
       data_adesione, data_attivazione, data_fine_adesione, data_revoca,
       km_tot_cumulati::DOUBLE AS km_tot_cumulati
FROM ${ledger_rows}
