-- Every snapshot with the run date.
SELECT *, DATE '$run_date' AS data_oggi FROM box_snapshots
