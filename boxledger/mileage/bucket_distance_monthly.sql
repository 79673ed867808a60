-- Each month's distance on each counter.
SELECT month_start, area, road, band, sum(step)::DOUBLE AS km FROM ${counter_steps} GROUP BY ALL
