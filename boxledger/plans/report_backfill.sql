-- Control figures of three quarterly reports, each from the rows loaded by its run date.
SELECT data_oggi, tsp,
       count(*) AS report_rows,
       count(DISTINCT targa_hmac) AS plates,
       count(data_revoca) AS revocation_rows,
       count(*) FILTER (perc_compl_del_serv_da_rinnovo = 1) AS completed_rows,
       sum(diff_km_prev_day::DECIMAL(18, 2))::DOUBLE AS km,
       max(di_datafile) AS last_file_day
FROM (
    FROM ${lifecycle_report run_date=2025-01-01 loaded_by=2025-01-01}
    UNION ALL FROM ${lifecycle_report run_date=2025-04-01 loaded_by=2025-04-01}
    UNION ALL FROM ${lifecycle_report run_date=2025-07-01 loaded_by=2025-07-01}
)
GROUP BY ALL
