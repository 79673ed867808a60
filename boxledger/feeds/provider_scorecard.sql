-- Rejected, repeated, late and unaccredited rows per provider and week.
WITH judged AS ${judged_snapshots}
SELECT tsp, di_week, provider_name,
       count(*) AS n_rows,
       count(reason) AS n_rejected,
       n_rows - count(DISTINCT judged) AS n_copies,
       if(provider_name IS NULL, NULL, count(*) FILTER (di_date - di_datafile > max_delay_days))
           AS n_late,
       count(*) FILTER (provider_name IS NULL OR di_datafile < accredited_from
                        OR di_datafile > accredited_to) AS n_unaccredited,
       list_sort(list(di_date - di_datafile))[(95 * n_rows + 99) // 100]::INTEGER AS p95_delay_days
FROM judged LEFT JOIN providers USING (tsp)
GROUP BY tsp, di_week, provider_name
