-- The clerks' verdicts on the revocations that each rule decided.
WITH claims AS (
    SELECT targa_hmac, data_revoca,
           CASE WHEN bool_or(stands) THEN 'stands'
                WHEN sum(n_next_activation) > 0 THEN 'next_activation'
                WHEN sum(n_still_driving) > 0 THEN 'still_driving'
                WHEN sum(n_repeated) > 0 THEN 'repeated'
                WHEN sum(n_healed) > 0 THEN 'healed'
                ELSE 'on_activation' END AS outcome
    FROM ${revocation_verdicts}
    WHERE targa_hmac IS NOT NULL
    GROUP BY targa_hmac, data_revoca
), verdicts AS (
    SELECT * FROM revocation_reviews
    WHERE genuine IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY targa_hmac, data_revoca ORDER BY reviewed_on DESC, review_id DESC) = 1
)
SELECT outcome, count(*) AS n_claims, count(genuine) AS n_reviewed,
       count(*) FILTER (genuine) AS n_genuine, n_genuine / nullif(n_reviewed, 0) AS genuine_share
FROM claims LEFT JOIN verdicts USING (targa_hmac, data_revoca)
GROUP BY outcome
