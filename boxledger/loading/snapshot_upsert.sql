-- The latest version of each snapshot. DuckDB sorts nulls last, so descending they rank lowest.
SELECT *
FROM box_snapshots
QUALIFY row_number() OVER (
    PARTITION BY $contract, data_attivazione, di_datafile
    ORDER BY di_run DESC, di_filename DESC, targa DESC, data_adesione DESC,
             data_fine_adesione DESC, data_revoca DESC, data_riattivazione DESC,
             data_raggiungimento_km_max DESC, km_max_percorribili DESC, soglia DESC,
             a1_u_eco DESC, a1_a_noeco DESC, a1_u_noeco DESC, a1_a_eco DESC, a1_e DESC,
             a2_e DESC, a2_u_eco DESC, a2_u_noeco DESC, a2_a_noeco DESC, a2_a_eco DESC,
             di_week DESC, di_date DESC) = 1
