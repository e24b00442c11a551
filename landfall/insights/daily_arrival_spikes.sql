-- uses: streaming/stream_daily_port_counts
SELECT today.port_code, today.arrival_date, today.arrivals,
       coalesce(sum(earlier.arrivals), 0) / 28 AS trailing_mean,
       today.arrivals >= 10 AND 14 * today.arrivals > coalesce(sum(earlier.arrivals), 0) AS is_spike
FROM stream_daily_port_counts AS today
LEFT JOIN stream_daily_port_counts AS earlier ON earlier.port_code = today.port_code
      AND today.arrival_date - earlier.arrival_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
