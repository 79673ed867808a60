-- The rows of "uncounted", which the enclosing statement defines, with exact counters and totals.
WITH parsed AS (
    SELECT targa_hmac, targa, categoria_veicolo, tipo_adesione, alimentazione_veicolo,
           classe_ambientale, tsp, data_adesione, data_attivazione, data_fine_adesione,
           data_revoca, data_riattivazione, data_raggiungimento_km_max,
           coalesce(km_max_percorribili, 0) AS km_max_percorribili,
           coalesce(soglia, 0) AS soglia,
           coalesce(TRY_CAST(regexp_extract(
               replace(trim(COLUMNS('^a[12]_.*'), ' '), ',', '.'),
               '$plain_decimal') AS DECIMAL(14, 2)), 0) AS "km_\0",
           COLUMNS('^di_'), data_oggi
    FROM uncounted
)
SELECT *,
       km_a1_u_eco + km_a1_a_eco + km_a2_u_eco + km_a2_a_eco AS km_tot_eco,
       km_a1_u_noeco + km_a1_a_noeco + km_a2_u_noeco + km_a2_a_noeco AS km_tot_noeco,
       km_a1_u_eco + km_a1_u_noeco + km_a1_a_eco + km_a1_a_noeco + km_a1_e AS km_tot_a1,
       km_a2_u_eco + km_a2_u_noeco + km_a2_a_eco + km_a2_a_noeco + km_a2_e AS km_tot_a2,
       km_a1_u_eco + km_a1_u_noeco + km_a2_u_eco + km_a2_u_noeco AS km_tot_u,
       km_a1_a_eco + km_a1_a_noeco + km_a2_a_eco + km_a2_a_noeco AS km_tot_a,
       km_a1_e + km_a2_e AS km_tot_e,
       km_a1_u_eco + km_a1_u_noeco AS km_tot_a1_u,
       km_a1_a_eco + km_a1_a_noeco AS km_tot_a1_a,
       km_a2_u_eco + km_a2_u_noeco AS km_tot_a2_u,
       km_a2_a_eco + km_a2_a_noeco AS km_tot_a2_a,
       km_tot_a1 + km_tot_a2 AS km_tot
FROM parsed
