-- Fault and tamper messages grouped by pauses of more than 30 minutes.
WITH messages AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY box_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTES AS starts
    FROM (SELECT DISTINCT * FROM box_events)
    WHERE event_type IN ('GPS_LOST', 'REBOOT', 'POWER_LOST', 'TAMPER')
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY box_id ORDER BY event_ts) AS incident
    FROM messages
)
SELECT box_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_events,
       bool_or(event_type = 'TAMPER') AS tampered
FROM numbered
GROUP BY box_id, incident
