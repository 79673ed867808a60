-- Faults before, and the removal nearest to, each revocation date of a plate.
WITH claims AS (
    SELECT targa_hmac, reported AS data_revoca, bool_or(verdict IS NULL) AS stands
    FROM ${event_rows}
    WHERE targa_hmac IS NOT NULL AND reported IS NOT NULL
    GROUP BY targa_hmac, reported
), paired AS (
    SELECT *, (event_ts::DATE - data_revoca)::INTEGER AS days
    FROM claims LEFT JOIN (SELECT DISTINCT * FROM box_events) USING (targa_hmac)
)
SELECT targa_hmac, data_revoca, stands,
       count(*) FILTER (event_type IN ('GPS_LOST', 'REBOOT', 'POWER_LOST')
                        AND days BETWEEN -10 AND 0) AS n_faults,
       first(event_id ORDER BY abs(days), event_ts, event_id)
           FILTER (event_type = 'REMOVE' AND abs(days) <= 7) AS removal_event_id,
       first(days ORDER BY abs(days), event_ts, event_id)
           FILTER (event_type = 'REMOVE' AND abs(days) <= 7) AS removal_offset_days
FROM paired
GROUP BY ALL
