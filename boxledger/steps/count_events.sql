-- The standing revocations of each contract that has any.
SELECT $contract, count(*) AS totale_revoche
FROM (SELECT DISTINCT $contract, data_revoca FROM ${event_rows} WHERE data_revoca IS NOT NULL)
GROUP BY ALL
