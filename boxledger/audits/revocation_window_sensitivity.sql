-- Standing revocations per provider, with the whole ledger derived anew for each window.
SELECT window_days, tsp,
       count(DISTINCT [$contract]) AS contracts,
       count(DISTINCT [$contract]) FILTER (data_revoca IS NOT NULL) AS revoked_contracts,
       count(DISTINCT ($contract, data_revoca)) FILTER (data_revoca IS NOT NULL) AS revocations
FROM (
    SELECT 30 AS window_days, * FROM ${event_rows window_days=30}
    UNION ALL SELECT 60, * FROM ${event_rows window_days=60}
    UNION ALL SELECT 90, * FROM ${event_rows window_days=90}
    UNION ALL SELECT 120, * FROM ${event_rows window_days=120}
    UNION ALL SELECT 180, * FROM ${event_rows window_days=180}
)
GROUP BY ALL
