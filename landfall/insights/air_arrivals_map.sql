-- uses: insights/usable_airports
SELECT floor(longitude)::INTEGER AS cell_longitude, floor(latitude)::INTEGER AS cell_latitude,
       count(DISTINCT port_code) AS ports, count(DISTINCT cicid) AS arrivals
FROM (SELECT * FROM usable_airports WHERE port_code IS NOT NULL
      QUALIFY ident = min(ident) OVER (PARTITION BY port_code))
LEFT JOIN raw_arrivals ON i94port = port_code AND i94mode = 1
GROUP BY ALL
