-- The distinct sets of lifecycle dates of each contract.
SELECT DISTINCT $contract, data_adesione, data_attivazione, data_fine_adesione, data_revoca
FROM ${clean_history}
