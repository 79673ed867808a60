-- Settled rows with the activation on the contract's next row.
SELECT $contract, place AS position, di_datafile,
       data_adesione, data_attivazione, data_fine_adesione, data_revoca,
       km_tot_cumulati::DOUBLE AS km_tot_cumulati, next_activation
FROM ${served_rows}
