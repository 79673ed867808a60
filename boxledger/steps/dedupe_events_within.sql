-- Ledger rows without revocations that closely follow the previous one.
SELECT * REPLACE (if(cleared_by IS NULL, data_revoca, NULL) AS data_revoca)
FROM (
    SELECT *, if(data_revoca - lag(data_revoca) OVER by_date <= $window_days, 'repeated', NULL)
               AS cleared_by
    FROM ${lifecycle_rows}
    WINDOW by_date AS (PARTITION BY $contract ORDER BY data_revoca NULLS FIRST, position)
)
