-- Valid snapshots without revocations on the activation day or undone by a reactivation.
SELECT * REPLACE (
           CASE WHEN data_revoca = data_attivazione THEN NULL
                WHEN data_riattivazione - data_revoca BETWEEN 0 AND $window_days THEN NULL
                ELSE data_revoca END AS data_revoca),
       DATE '$run_date' AS data_oggi
FROM ${valid_snapshots}
