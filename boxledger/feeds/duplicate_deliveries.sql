-- Snapshots delivered more than once.
WITH contents AS (
    SELECT *, row(*COLUMNS('^([^d]|data_)')) AS content FROM box_snapshots
), versions AS (
    SELECT *, count(DISTINCT content) OVER (
               PARTITION BY $contract, data_attivazione, di_datafile, di_run) AS versions_in_run
    FROM contents
)
SELECT $contract, data_attivazione, di_datafile,
       count(*) AS n_rows,
       count(DISTINCT di_run) AS n_runs,
       count(DISTINCT content) AS n_versions,
       CASE WHEN n_versions = 1 THEN if(n_runs = 1, 'copy', 'resent')
            ELSE if(max(versions_in_run) > 1, 'conflict', 'corrected') END AS kind,
       max(di_date) AS last_loaded
FROM versions
GROUP BY $contract, data_attivazione, di_datafile
HAVING n_rows > 1
