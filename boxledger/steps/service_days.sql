-- Settled rows with the length of the term and the days served that they show.
SELECT $contract, place AS position, di_datafile,
       data_adesione, data_attivazione, data_fine_adesione, data_revoca,
       km_tot_cumulati::DOUBLE AS km_tot_cumulati, giorni_anno, giorni_diff
FROM ${served_rows}
