-- Each registered plate's line of predecessors, walked one step at a time.
WITH RECURSIVE links AS (
    SELECT targa_hmac AS plate, arg_max(replaces_hmac, (valid_from, record_id)) AS predecessor
    FROM vehicle_registry
    WHERE replaces_hmac IS NOT NULL
    GROUP BY ALL
), driven AS MATERIALIZED (
    SELECT targa_hmac AS plate, sum(diff_km_prev_day) AS km FROM ${ledger_rows} GROUP BY ALL
), walks(targa_hmac, plate, path) AS (
    SELECT DISTINCT targa_hmac, targa_hmac, [targa_hmac] FROM vehicle_registry
    UNION ALL
    SELECT targa_hmac, predecessor, list_append(path, predecessor)
    FROM walks JOIN links USING (plate)
    WHERE NOT list_contains(path, predecessor)
)
SELECT targa_hmac,
       max(plate) FILTER (predecessor IS NULL) AS root_hmac,
       max(len(path) - 1) FILTER (predecessor IS NULL)::INTEGER AS depth,
       coalesce(sum(km) FILTER (len(path) = 1), 0)::DOUBLE AS own_km,
       if(root_hmac IS NULL, NULL, coalesce(sum(km), 0))::DOUBLE AS chain_km,
       root_hmac IS NULL AS looped
FROM walks LEFT JOIN links USING (plate) LEFT JOIN driven USING (plate)
GROUP BY targa_hmac
