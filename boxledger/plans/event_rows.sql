-- Ledger rows after the three passes over revocations, with the rule that cleared each date.
WITH judged AS (
    SELECT *, data_revoca AS reported,
           CASE WHEN data_revoca IS NULL THEN NULL
                WHEN data_revoca - lag(data_revoca) OVER by_date <= $window_days THEN 'repeated'
                WHEN km_tot_cumulati > lag(km_tot_cumulati) OVER by_date THEN 'still_driving'
           END AS verdict
    FROM ${ledger_rows}
    WINDOW by_date AS (PARTITION BY $contract ORDER BY data_revoca NULLS FIRST, place)
), screened AS (
    SELECT * REPLACE (if(verdict IS NULL, data_revoca, NULL) AS data_revoca) FROM judged
), backdated AS (
    SELECT * REPLACE (
               min(data_adesione) OVER (PARTITION BY $contract ORDER BY data_revoca NULLS FIRST)
               AS data_adesione),
           data_revoca = lead(data_attivazione) OVER (
               PARTITION BY $contract ORDER BY data_attivazione, data_revoca NULLS FIRST, place)
               AS handover
    FROM screened
)
SELECT * EXCLUDE (handover) REPLACE (
           if(handover, NULL, data_revoca) AS data_revoca,
           if(handover, 'next_activation', verdict) AS verdict)
FROM backdated
