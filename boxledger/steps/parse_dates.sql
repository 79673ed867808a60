-- Every snapshot with its five lifecycle dates typed.
SELECT targa_hmac, targa, categoria_veicolo, tipo_adesione, alimentazione_veicolo,
       classe_ambientale, tsp,
       try_strptime(regexp_extract(
           COLUMNS('^data_(adesione|attivazione|fine_adesione|revoca|riattivazione)$'),
           '$day_first'), '%d-%m-%Y')::DATE AS "\0",
       data_raggiungimento_km_max, km_max_percorribili, soglia,
       COLUMNS('^a[12]_'), COLUMNS('^di_')
FROM $snapshots
