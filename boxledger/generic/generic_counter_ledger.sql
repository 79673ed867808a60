-- Each user's event values as a counter: its steps and their running total.
WITH readings AS (
    SELECT event_id, user_id, ts,
           coalesce(TRY_CAST(if(abs(value) < 1e9, value, 0)::VARCHAR AS DECIMAL(14, 2)), 0) AS exact
    FROM events
    WHERE ts IS NOT NULL
), stepped AS (
    SELECT *,
           exact - lag(exact, 1, 0) OVER (PARTITION BY user_id ORDER BY ts, event_id, exact)
               AS change,
           CASE WHEN change > 0 THEN change WHEN change < -100 THEN exact ELSE 0 END AS step
    FROM readings
)
SELECT event_id, user_id, ts, exact::DOUBLE AS reading, step::DOUBLE AS delta,
       (sum(step) OVER (PARTITION BY user_id ORDER BY ts))::DOUBLE AS running_total
FROM stepped
