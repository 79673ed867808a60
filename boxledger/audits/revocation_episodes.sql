-- Each contract's revocation dates in episodes, walked date by date.
WITH RECURSIVE dates AS MATERIALIZED (
    SELECT $contract, [$contract] AS contract, data_revoca,
           row_number() OVER (PARTITION BY $contract ORDER BY data_revoca) AS place
    FROM ${clean_history}
    WHERE data_revoca IS NOT NULL
    GROUP BY $contract, data_revoca
), walked(contract, place, first_date) AS (
    SELECT contract, place, data_revoca FROM dates WHERE place = 1
    UNION ALL
    SELECT d.contract, d.place,
           if(data_revoca - first_date <= $window_days, first_date, data_revoca)
    FROM walked w JOIN dates d ON d.contract = w.contract AND d.place = w.place + 1
)
SELECT $contract,
       (row_number() OVER (PARTITION BY $contract ORDER BY first_date))::INTEGER AS episode_no,
       first_date, max(data_revoca) AS last_date, count(*)::INTEGER AS n_dates
FROM dates JOIN walked USING (contract, place)
GROUP BY $contract, first_date
