-- The terms with a stand-in date for no revocation.
SELECT * REPLACE (coalesce(data_revoca, DATE '$no_revocation') AS data_revoca) FROM ${term_ledger}
