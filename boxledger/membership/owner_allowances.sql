-- Allowances and distance per owner at activation, and year.
WITH owned AS (
    SELECT *, (SELECT owner_id FROM vehicle_registry r
               WHERE r.targa_hmac = u.targa_hmac AND valid_from <= data_attivazione
               ORDER BY valid_from DESC, record_id DESC LIMIT 1) AS owner_id
    FROM ${allowance_usage} u
)
SELECT owner_id, year(data_attivazione)::INTEGER AS activation_year,
       count(DISTINCT targa_hmac) AS plates,
       count(*) AS terms,
       sum(km_limit)::BIGINT AS km_limit,
       sum(km_used::DECIMAL(18, 2))::DOUBLE AS km_used,
       coalesce(sum(km_over::DECIMAL(18, 2)), 0)::DOUBLE AS km_over
FROM owned
WHERE owner_id IS NOT NULL
GROUP BY ALL
