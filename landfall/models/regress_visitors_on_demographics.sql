-- The full fit adds to the fit by size a fit on the part of the second predictor that size leaves
-- unexplained (the Frisch-Waugh theorem).
-- uses: insights/census_cities
WITH logs AS (
    SELECT * EXCLUDE (largest_race), ln(1 + visitors) AS log_visitors,
           ln(total_population) - avg(ln(total_population)) OVER () AS x,
           ln(foreign_born) - avg(ln(foreign_born)) OVER () AS z
    FROM census_cities
    WHERE total_population > 0 AND foreign_born > 0
),
by_size AS (
    SELECT *, avg(log_visitors) OVER () + unit * sum(unit * log_visitors) OVER () AS fitted_by_size,
           z - unit * sum(unit * z) OVER () AS rest
    FROM (SELECT *, if(avg(x * x) OVER () > 1e-12, x / sqrt(sum(x * x) OVER ()), 0) AS unit
          FROM logs)
)
SELECT * EXCLUDE (x, z, unit, rest),
       fitted_by_size + if(avg(rest * rest) OVER () > 1e-12,
                           rest * sum(rest * log_visitors) OVER () / sum(rest * rest) OVER (),
                           0) AS fitted_full
FROM by_size
