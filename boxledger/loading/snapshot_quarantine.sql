-- The rejected snapshots, as they came.
SELECT * FROM ${judged_snapshots} WHERE reason IS NOT NULL
