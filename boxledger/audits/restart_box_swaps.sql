-- Restarts within a term, and those with the installation of a box between the two file days.
WITH restarts AS (
    SELECT *, EXISTS (
               FROM box_events e
               WHERE e.targa_hmac = r.targa_hmac AND event_type = 'INSTALL'
                 AND event_ts::DATE BETWEEN prev_day AND di_datafile) AS swapped
    FROM ${counter_resets} r
    WHERE cause NOT IN ('first_reading', 'provider_change', 'new_term')
)
SELECT tsp, cause, count(*) AS restarts, count(*) FILTER (swapped) AS box_swaps,
       sum(if(swapped, 0, km_tot)::DECIMAL(18, 2))::DOUBLE AS km_without_swap
FROM restarts
GROUP BY ALL
