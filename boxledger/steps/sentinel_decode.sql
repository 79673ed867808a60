-- The rows of the null-safe join, except that a revocation on the stand-in date is lost.
SELECT * REPLACE (nullif(data_revoca, DATE '$no_revocation') AS data_revoca)
FROM ${join_completion}
