-- Each vehicle's terms in sequence.
SELECT * REPLACE (km::DOUBLE AS km) FROM ${term_rows}
