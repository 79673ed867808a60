-- A run date's partition holds that day's report.
SELECT * FROM ${lifecycle_report}
