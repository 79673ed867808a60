-- For each reported revocation, the rows that each rule cleared.
WITH verdicts AS (
    SELECT $contract, data_revoca, di_datafile,
           if(data_revoca = data_attivazione, 'on_activation', 'healed') AS verdict
    FROM ${valid_snapshots}
    WHERE data_revoca = data_attivazione
       OR data_riattivazione - data_revoca BETWEEN 0 AND $window_days
    UNION ALL
    SELECT $contract, reported, di_datafile, verdict FROM ${event_rows} WHERE reported IS NOT NULL
)
SELECT $contract, data_revoca, min(di_datafile) AS first_seen, max(di_datafile) AS last_seen,
       count(*) FILTER (verdict = 'on_activation') AS n_on_activation,
       count(*) FILTER (verdict = 'healed') AS n_healed,
       count(*) FILTER (verdict = 'repeated') AS n_repeated,
       count(*) FILTER (verdict = 'still_driving') AS n_still_driving,
       count(*) FILTER (verdict = 'next_activation') AS n_next_activation,
       bool_or(verdict IS NULL) AS stands
FROM verdicts
GROUP BY ALL
