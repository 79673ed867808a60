-- Faults per box and mean voltage, per provider and firmware version.
WITH messages AS (
    SELECT DISTINCT *, if(json_valid(detail), detail, NULL)::JSON AS parsed FROM box_events
)
SELECT tsp,
       if(json_type(parsed, '/firmware') = 'VARCHAR', parsed ->> 'firmware', NULL) AS firmware,
       count(*) AS n_events,
       count(DISTINCT box_id) AS n_boxes,
       count(*) FILTER (event_type IN ('GPS_LOST', 'REBOOT', 'POWER_LOST')) AS n_faults,
       n_faults / n_boxes AS faults_per_box,
       avg(TRY_CAST(parsed ->> 'volts' AS DOUBLE))
           FILTER (json_type(parsed, '/volts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS mean_volts
FROM messages
GROUP BY tsp, firmware
