WITH flown AS (
    SELECT i94port, count(DISTINCT cicid) AS air_arrivals
    FROM raw_arrivals WHERE i94mode = 1 GROUP BY ALL
),
tested AS (
    SELECT code AS port_code, city AS port_city, air_arrivals, count(DISTINCT ident) AS candidates,
           bool_or(iso_country = 'US') AS in_country,
           bool_or(iso_country = 'US' AND iso_region = 'US-' || trim(state, ' ')) AS in_region,
           bool_or(iso_country = 'US' AND iso_region = 'US-' || trim(state, ' ')
                   AND type <> 'closed') AS is_matched
    FROM port_codes
    JOIN flown ON i94port = code AND air_arrivals > 0
    LEFT JOIN airport_codes ON iata_code = code
    GROUP BY ALL
)
SELECT port_code, port_city, air_arrivals, candidates,
       CASE WHEN in_region THEN 'not_open' WHEN in_country THEN 'other_region'
            WHEN candidates > 0 THEN 'other_country' ELSE 'no_airport' END AS reason
FROM tested
WHERE is_matched IS NOT TRUE
