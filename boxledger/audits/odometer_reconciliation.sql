-- Box distance between two inspections against the odometer's.
WITH kept AS (
    SELECT * FROM odometer_checks
    WHERE targa_hmac IS NOT NULL AND odometer_km > 0
    QUALIFY check_id = max(check_id) OVER (PARTITION BY targa_hmac, checked_on)
), intervals AS (
    SELECT check_id, targa_hmac, lag(checked_on) OVER by_day AS from_day, checked_on AS to_day,
           odometer_km::BIGINT - lag(odometer_km) OVER by_day AS odometer_diff
    FROM kept
    WINDOW by_day AS (PARTITION BY targa_hmac ORDER BY checked_on)
    QUALIFY from_day IS NOT NULL
), measured AS (
    SELECT i.*, coalesce(sum(diff_km_prev_day), 0)::DOUBLE AS box_km,
           count(DISTINCT di_datafile)::INTEGER AS days_reported
    FROM intervals i
    LEFT JOIN ${ledger_rows} l
        ON l.targa_hmac = i.targa_hmac AND di_datafile > from_day AND di_datafile <= to_day
    GROUP BY ALL
)
SELECT *, CASE WHEN odometer_diff < 0 THEN 'wound_back'
               WHEN days_reported = 0 THEN 'no_box_data'
               WHEN 2 * box_km < odometer_diff THEN 'under_recorded'
               ELSE 'ok' END AS finding
FROM measured
