-- Each contract's latest term that has started by the run date.
WITH current_terms AS (
    SELECT *, [$contract] AS contract
    FROM ${term_rows}
    WHERE data_attivazione <= DATE '$run_date'
    QUALIFY row_number() OVER (
        PARTITION BY $contract ORDER BY data_attivazione DESC, data_fine_adesione DESC) = 1
), last_days AS (
    SELECT [$contract] AS contract, max(di_datafile) AS last_file_day,
           arg_max(km_tot_cumulati, di_datafile) AS vehicle_km
    FROM ${ledger_rows}
    GROUP BY ALL
), totals AS (
    SELECT [$contract] AS contract, totale_rinnovi, totale_revoche FROM ${contract_totals}
)
SELECT $term, revoked_on,
       CASE WHEN revoked_on <= DATE '$run_date' THEN 'revoked'
            WHEN data_fine_adesione <= DATE '$run_date' THEN 'expired'
            ELSE 'active' END AS status,
       km::DOUBLE AS term_km, vehicle_km::DOUBLE AS vehicle_km, last_file_day,
       totale_rinnovi, totale_revoche
FROM current_terms JOIN last_days USING (contract) JOIN totals USING (contract)
