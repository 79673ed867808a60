-- The landing lines that can be loaded, as snapshots.
WITH lines AS (
    SELECT DISTINCT di_filename, di_run, line_no, received_at,
           regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text,
           regexp_extract(di_filename, '^[^_]*_(\d{8})_', 1) AS day_text
    FROM landing_lines
), split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(text, ';')] AS f,
           try_strptime(day_text, '%Y%m%d')::DATE AS di_datafile
    FROM lines
    WHERE trim(text, ' ') <> '' AND lower(split_part(text, ';', 1)) <> 'targa_hmac'
)
SELECT f[1] AS targa_hmac, f[2] AS targa, f[3] AS categoria_veicolo, f[4] AS tipo_adesione,
       f[5] AS alimentazione_veicolo, f[6] AS classe_ambientale, f[7] AS tsp,
       f[8] AS data_adesione, f[9] AS data_attivazione, f[10] AS data_fine_adesione,
       f[11] AS data_revoca, f[12] AS data_riattivazione, f[13] AS data_raggiungimento_km_max,
       TRY_CAST(regexp_extract(f[14], '^[+-]?\d+$') AS INTEGER) AS km_max_percorribili,
       TRY_CAST(regexp_extract(f[15], '^[+-]?\d+$') AS INTEGER) AS soglia,
       f[16] AS a1_u_eco, f[17] AS a1_a_noeco, f[18] AS a1_u_noeco, f[19] AS a1_a_eco,
       f[20] AS a1_e, f[21] AS a2_e, f[22] AS a2_u_eco, f[23] AS a2_u_noeco,
       f[24] AS a2_a_noeco, f[25] AS a2_a_eco,
       di_datafile, di_filename, strftime(di_datafile, '%G-W%V') AS di_week,
       received_at::DATE AS di_date, di_run, line_no
FROM split
WHERE year(di_datafile) >= 1
  AND len(f) = 25
  AND (f[14] IS NULL OR km_max_percorribili IS NOT NULL)
  AND (f[15] IS NULL OR soglia IS NOT NULL)
