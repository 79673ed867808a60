-- Outages: from a loss of power that does not follow another, to the next return.
WITH messages AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type) OVER (
               PARTITION BY box_id ORDER BY event_ts, event_id) AS changes
    FROM (SELECT DISTINCT * FROM box_events WHERE event_type IN ('POWER_LOST', 'POWER_BACK'))
), numbered AS (
    SELECT *, changes AND event_type = 'POWER_LOST' AS starts,
           sum(starts::INTEGER) OVER (PARTITION BY box_id ORDER BY event_ts, event_id) AS outage
    FROM messages
)
SELECT max(event_id) FILTER (starts) AS start_event_id, box_id,
       max(targa_hmac) FILTER (starts) AS targa_hmac,
       min(event_ts) AS lost_at,
       min(event_ts) FILTER (event_type = 'POWER_BACK') AS back_at,
       (epoch_us(back_at) - epoch_us(lost_at)) // 1000000 AS outage_seconds,
       count(*) FILTER (event_type = 'POWER_LOST') AS n_losses
FROM numbered
WHERE outage > 0
GROUP BY box_id, outage
