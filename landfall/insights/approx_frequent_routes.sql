SELECT i94cit AS country_code, airline, i94port AS port_code, count(*) AS reports_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM raw_arrivals
WHERE i94cit IS NOT NULL AND airline IS NOT NULL AND i94port IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY 500 * reports_estimate >= total_reports
