SELECT *, (row_number() OVER by_traffic)::INTEGER AS position,
       arrivals / nullif(sum(arrivals) OVER (), 0) AS share,
       sum(arrivals) OVER by_traffic / nullif(sum(arrivals) OVER (), 0) AS cumulative_share
FROM (SELECT code AS port_code, city AS port_city, count(DISTINCT cicid) AS arrivals
      FROM port_codes LEFT JOIN raw_arrivals ON i94port = code GROUP BY ALL)
WINDOW by_traffic AS (ORDER BY arrivals DESC, port_code)
