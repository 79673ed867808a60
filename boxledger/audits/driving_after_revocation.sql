-- What a plate reported in the 90 days after each standing revocation.
SELECT r.*,
       coalesce(sum(diff_km_prev_day), 0)::DOUBLE AS km_after,
       count(DISTINCT di_datafile)::INTEGER AS days_reported,
       min(di_datafile) FILTER (diff_km_prev_day > 0) AS first_driven_on
FROM (SELECT $contract, data_revoca FROM ${event_rows}
      WHERE data_revoca IS NOT NULL AND targa_hmac IS NOT NULL) r
LEFT JOIN ${ledger_rows} l
    ON l.targa_hmac = r.targa_hmac AND di_datafile - r.data_revoca BETWEEN 1 AND 90
GROUP BY ALL
