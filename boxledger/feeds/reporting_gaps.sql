-- Runs of 30 or more days on which a term was in force but did not report.
WITH reports AS (
    SELECT $term, di_datafile AS day FROM ${clean_history}
), silent AS (
    SELECT $term, day FROM ${covered_days}
    WHERE day >= DATE '$reporting_start' AND day < DATE '$run_date'
    EXCEPT FROM reports
), runs AS (
    SELECT *, ($term) AS term,
           day - (row_number() OVER (PARTITION BY $term ORDER BY day))::INTEGER AS run
    FROM silent
), last_reports AS (
    SELECT ($term) AS term, max(day) AS last_report FROM reports GROUP BY ALL
)
SELECT $term, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       last_report > last_day AS resumed
FROM runs JOIN last_reports USING (term)
GROUP BY $term, run, last_report
HAVING n_days >= 30
