-- Messages per provider in each of the seven weeks that hold their day.
SELECT event_ts::DATE - days_back::INTEGER AS window_start, tsp,
       count(*) AS n_events,
       count(*) FILTER (event_type IN ('GPS_LOST', 'REBOOT', 'POWER_LOST')) AS n_faults,
       count(*) FILTER (event_type = 'TAMPER') AS n_tamper
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_back FROM box_events)
GROUP BY ALL
