-- A stage holds the rows that were written to it.
SELECT * FROM ${valid_snapshots}
