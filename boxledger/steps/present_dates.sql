-- The same rows as the export for office use.
SELECT * FROM ${report_display_export}
