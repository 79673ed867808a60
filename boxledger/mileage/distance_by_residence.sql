-- Distance per quarter and town of residence on the file day.
WITH placed AS (
    SELECT l.targa_hmac, di_datafile, diff_km_prev_day, province, town, owner_id
    FROM (SELECT *, [$vehicle] AS vehicle FROM ${ledger_rows}) l
    LEFT JOIN vehicle_registry r ON r.targa_hmac = l.targa_hmac AND valid_from <= di_datafile
    QUALIFY row_number() OVER (
        PARTITION BY vehicle, place ORDER BY valid_from DESC, record_id DESC) = 1
)
SELECT date_trunc('quarter', di_datafile)::DATE AS quarter_start, province, town,
       count(DISTINCT targa_hmac) AS plates, count(DISTINCT owner_id) AS owners,
       sum(diff_km_prev_day)::DOUBLE AS km
FROM placed
GROUP BY ALL
