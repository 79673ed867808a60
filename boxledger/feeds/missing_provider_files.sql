-- Runs of days on which an accredited provider delivered nothing.
WITH calendar AS (
    SELECT *, unnest(range(DATE '$reporting_start', DATE '$run_date', INTERVAL 1 DAY))::DATE AS day
    FROM providers
), missing AS (
    SELECT tsp, day, day - (row_number() OVER (PARTITION BY tsp ORDER BY day))::INTEGER AS run
    FROM calendar c
    WHERE day BETWEEN accredited_from AND coalesce(accredited_to, day)
      AND NOT EXISTS (FROM box_snapshots s WHERE s.tsp = c.tsp AND di_datafile = day)
), runs AS (
    SELECT tsp, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days
    FROM missing
    GROUP BY tsp, run
)
SELECT *, (SELECT count(DISTINCT targa_hmac) FROM box_snapshots s
           WHERE s.tsp = runs.tsp AND di_datafile = first_day - 1) AS plates_day_before
FROM runs
