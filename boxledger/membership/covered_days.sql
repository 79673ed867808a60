-- Every term with each day on which it is in force.
SELECT *, data_attivazione + unnest(range(ended_on - data_attivazione))::INTEGER AS day
FROM ${term_rows}
