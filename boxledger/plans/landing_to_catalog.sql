-- The report over the history together with the rows loaded from the providers' files.
WITH combined AS (
    FROM box_snapshots
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no) FROM ${ingest_provider_files}
)
SELECT * FROM ${lifecycle_report run_date=2025-08-01 snapshots=combined}
