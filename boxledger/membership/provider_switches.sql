-- Moves from each provider to each provider at a vehicle's next term.
WITH terms AS (SELECT *, [$vehicle] AS vehicle FROM ${term_rows}),
moves AS (
    SELECT year(later.data_attivazione)::INTEGER AS switch_year,
           earlier.tsp AS from_tsp, later.tsp AS to_tsp,
           count(*) AS moves, count(DISTINCT earlier.vehicle) AS vehicles,
           median(earlier.gap_days::DOUBLE) AS median_gap_days
    FROM terms earlier
    JOIN terms later ON later.vehicle = earlier.vehicle AND later.term_no = earlier.term_no + 1
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY switch_year, from_tsp) AS share FROM moves
