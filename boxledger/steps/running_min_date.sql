-- Ledger rows with the contract's earliest join day so far, in order of revocation.
SELECT * REPLACE (
           min(data_adesione) OVER (PARTITION BY $contract ORDER BY data_revoca NULLS FIRST)
           AS data_adesione)
FROM ${lifecycle_rows}
