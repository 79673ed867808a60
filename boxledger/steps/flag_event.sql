-- Cleaned snapshots, with 1 where they carry a revocation.
SELECT *, (data_revoca IS NOT NULL)::INTEGER AS numero_revoche FROM ${clean_history}
