-- The terms seen without a revocation, for each contract that has any.
SELECT $contract, count(*)::INTEGER AS totale_rinnovi
FROM (SELECT DISTINCT $term, data_adesione FROM ${event_rows} WHERE data_revoca IS NULL)
GROUP BY ALL
