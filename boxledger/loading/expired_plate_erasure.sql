-- What erasing the plates that expired before 2024-07-01 takes from each table.
WITH expired AS (
    SELECT targa_hmac FROM ${parse_dates}
    WHERE targa_hmac IS NOT NULL
    GROUP BY targa_hmac
    HAVING count(*) FILTER (
        di_datafile >= DATE '2024-07-01' OR data_fine_adesione >= DATE '2024-07-01') = 0
), stored (table_name, plate, link) AS (
    SELECT 'vehicle_registry', targa_hmac, replaces_hmac FROM vehicle_registry
    UNION ALL SELECT 'box_snapshots', targa_hmac, NULL FROM box_snapshots
    UNION ALL SELECT 'box_events', targa_hmac, NULL FROM box_events
    UNION ALL SELECT 'odometer_checks', targa_hmac, NULL FROM odometer_checks
    UNION ALL SELECT 'revocation_reviews', targa_hmac, NULL FROM revocation_reviews
    UNION ALL SELECT 'box_inspections', targa_hmac, NULL FROM box_inspections
    UNION ALL SELECT 'lifecycle_report', targa_hmac, NULL FROM ${lifecycle_report}
), judged AS (
    SELECT *, coalesce(plate IN (FROM expired), false) AS erased,
           coalesce(link IN (FROM expired), false) AS linked
    FROM stored
)
SELECT table_name,
       count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_kept,
       count(DISTINCT plate) FILTER (erased) AS plates_erased,
       count(*) FILTER (linked AND NOT erased) AS links_cleared
FROM unnest(['vehicle_registry', 'box_snapshots', 'box_events', 'odometer_checks',
             'revocation_reviews', 'box_inspections', 'lifecycle_report']) AS names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
