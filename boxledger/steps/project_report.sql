-- Every settled ledger row in the report's 47 columns.
SELECT e.targa_hmac, e.tipo_adesione, e.categoria_veicolo, e.alimentazione_veicolo,
       e.classe_ambientale, e.tsp, e.data_adesione, e.data_attivazione, e.data_fine_adesione,
       e.data_revoca, data_riattivazione, data_raggiungimento_km_max, km_max_percorribili, soglia,
       km_a1_u_noeco::DOUBLE AS km_a1_u_noeco, km_a1_u_eco::DOUBLE AS km_a1_u_eco,
       COLUMNS('^km_(a1_a|a1_e|a2).*')::DOUBLE AS "\0",
       di_datafile,
       COLUMNS('^km_tot_[^c].*')::DOUBLE AS "\0",
       diff_km_prev_day::DOUBLE AS diff_km_prev_day,
       km_tot_cumulati::DOUBLE AS km_tot_cumulati_fino_ad_oggi,
       coalesce(totale_rinnovi, 0) AS totale_rinnovi,
       coalesce(totale_revoche, 0) AS totale_revoche,
       perc_compl_del_serv_da_rinnovo, data_oggi, di_filename, di_week, targa, di_date, di_run
FROM (SELECT *, coalesce(data_revoca, DATE 'infinity') AS revoked FROM ${event_rows}) e
LEFT JOIN ${contract_totals} c USING ($contract)
LEFT JOIN (SELECT *, coalesce(data_revoca, DATE 'infinity') AS revoked FROM ${term_ledger}) t
    USING ($term, data_adesione, revoked)
