-- Ledger rows without revocations that come while the running distance rises.
SELECT * REPLACE (if(cleared_by IS NULL, data_revoca, NULL) AS data_revoca)
FROM (
    SELECT *, if(data_revoca IS NOT NULL AND km_tot_cumulati > lag(km_tot_cumulati) OVER by_date,
                 'counter_rose', NULL) AS cleared_by
    FROM ${lifecycle_rows}
    WINDOW by_date AS (PARTITION BY $contract ORDER BY data_revoca NULLS FIRST, position)
)
