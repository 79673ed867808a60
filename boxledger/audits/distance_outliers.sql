-- Days far above the vehicle's median distance per day. Rates are in hundredths of a km.
WITH rates AS (
    SELECT $vehicle, di_datafile,
           (sign(km_day) * (((1000 * abs(km_day))::HUGEINT // days_covered + 5) // 10))::DOUBLE
               AS rate
    FROM ${vehicle_days}
    WHERE days_covered IS NOT NULL
), centred AS (
    SELECT *, median(rate) OVER (PARTITION BY $vehicle) AS centre
    FROM rates
    QUALIFY count(*) OVER (PARTITION BY $vehicle) >= 10
), scaled AS (
    SELECT *, median(abs(rate - centre)) OVER (PARTITION BY $vehicle) AS deviation FROM centred
)
SELECT $vehicle, di_datafile,
       rate / 100 AS km_per_day, centre / 100 AS median_km, deviation / 100 AS mad_km
FROM scaled
WHERE rate - centre > greatest(10 * deviation, 10000)
