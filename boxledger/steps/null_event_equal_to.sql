-- Valid snapshots without revocations on the day of activation.
SELECT * REPLACE (nullif(data_revoca, data_attivazione) AS data_revoca) FROM ${valid_snapshots}
