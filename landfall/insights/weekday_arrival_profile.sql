-- uses: plans/reports
SELECT port_code, weekday::INTEGER + 1 AS dayofweek,
       count(DISTINCT immigration_id) FILTER (dayofweek(arrival_date) = weekday) AS arrivals,
       count(DISTINCT immigration_id) FILTER (dayofweek(departure_date) = weekday) AS departures,
       arrivals / nullif(sum(arrivals) OVER (PARTITION BY port_code), 0) AS arrival_share
FROM (SELECT *, unnest(range(7)) AS weekday FROM reports WHERE port_code IS NOT NULL)
GROUP BY port_code, weekday
