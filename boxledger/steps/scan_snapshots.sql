-- The snapshots as they were loaded.
SELECT * FROM box_snapshots
