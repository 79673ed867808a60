-- Valid snapshots without revocations that a prompt reactivation undoes.
SELECT * REPLACE (
           if(data_riattivazione - data_revoca BETWEEN 0 AND $window_days, NULL, data_revoca)
           AS data_revoca)
FROM ${valid_snapshots}
