-- The revocations that stand.
SELECT $contract, data_revoca FROM ${event_rows} WHERE data_revoca IS NOT NULL
