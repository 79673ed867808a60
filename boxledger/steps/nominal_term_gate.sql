-- Snapshots with a valid one-year term.
SELECT * FROM ${valid_snapshots}
