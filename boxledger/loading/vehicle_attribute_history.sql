-- One version per run of a plate's reported days with equal attributes.
WITH days AS (
    SELECT $contract, di_datafile
    FROM ${clean_history}
    WHERE targa_hmac IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY targa_hmac, di_datafile
        ORDER BY di_run DESC, di_filename DESC, data_attivazione DESC, categoria_veicolo DESC,
                 tipo_adesione DESC, alimentazione_veicolo DESC, classe_ambientale DESC,
                 tsp DESC) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY ($contract) IS DISTINCT FROM
            lag(($contract)) OVER (PARTITION BY targa_hmac ORDER BY di_datafile)
)
SELECT targa_hmac, (row_number() OVER by_day)::INTEGER AS version_no,
       * EXCLUDE (targa_hmac, di_datafile),
       di_datafile AS valid_from, lead(di_datafile) OVER by_day - 1 AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY targa_hmac ORDER BY di_datafile)
