-- Each customer's orders, and those that come over 90 days after the one before.
WITH judged AS (
    SELECT o_custkey AS c_custkey, o_orderdate::DATE AS day,
           if(day - lag(day) OVER (PARTITION BY o_custkey ORDER BY day) <= $window_days, NULL, day)
               AS kept
    FROM orders
    WHERE o_orderdate IS NOT NULL
)
SELECT c_custkey, count(day) AS n_events, count(kept) AS n_kept,
       min(kept) AS first_kept, max(kept) AS last_kept
FROM customer LEFT JOIN judged USING (c_custkey)
GROUP BY c_custkey
