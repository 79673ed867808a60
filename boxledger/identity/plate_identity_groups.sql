-- Each hash with everything that it reaches through shared number plates.
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT DISTINCT targa_hmac AS member,
           nullif(translate(replace(targa, ' ', ''), $capitals), '') AS plate
    FROM box_snapshots
    WHERE targa_hmac IS NOT NULL
), reached(targa_hmac, member) AS (
    SELECT member, member FROM seen
    UNION
    SELECT targa_hmac, other.member
    FROM reached JOIN seen own USING (member) JOIN seen other ON other.plate = own.plate
)
SELECT targa_hmac, min(member) AS group_hmac, count(DISTINCT member) AS n_hashes,
       count(DISTINCT plate) AS n_plates
FROM reached JOIN seen USING (member)
GROUP BY targa_hmac
