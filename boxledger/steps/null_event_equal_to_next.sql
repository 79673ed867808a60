-- Ledger rows without revocations that fall on the next row's activation.
SELECT * REPLACE (nullif(data_revoca, lead(data_attivazione) OVER by_term) AS data_revoca)
FROM ${lifecycle_rows}
WINDOW by_term AS (
    PARTITION BY $contract ORDER BY data_attivazione, data_revoca NULLS FIRST, position)
