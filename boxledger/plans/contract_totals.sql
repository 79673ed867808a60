-- Renewals and real revocations per contract; 0 for contracts with a null in their key.
SELECT $contract,
       count(DISTINCT (data_adesione, data_attivazione, data_fine_adesione))
           FILTER (identified AND data_revoca IS NULL)::INTEGER AS totale_rinnovi,
       count(DISTINCT data_revoca) FILTER (identified) AS totale_revoche
FROM (SELECT *, list_count([$contract]) = 6 AS identified FROM ${event_rows})
GROUP BY ALL
