-- The report with the newest file day first.
SELECT * FROM ${lifecycle_report} ORDER BY di_datafile DESC
