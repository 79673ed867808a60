-- Reported revocations with each removal of the box within seven days.
SELECT DISTINCT targa_hmac, tsp, data_revoca, event_id, box_id, event_ts,
       (event_ts::DATE - data_revoca)::INTEGER AS offset_days
FROM ${clean_history} JOIN box_events USING (targa_hmac, tsp)
WHERE event_type = 'REMOVE' AND abs(offset_days) <= 7
