-- uses: plans/reports
SELECT port_code, year, month, code AS country_code, country,
       count(DISTINCT immigration_id) AS arrivals,
       (dense_rank() OVER (PARTITION BY port_code, year, month ORDER BY arrivals DESC))::INTEGER
           AS rank
FROM reports JOIN country_codes ON code = country_of_citizenship
WHERE port_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY port_code, year, month, code, country
QUALIFY rank <= 3
