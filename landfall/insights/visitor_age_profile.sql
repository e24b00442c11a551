-- uses: plans/all_reports
SELECT port_code, visa_type,
       CASE WHEN age BETWEEN 0 AND 119 THEN floor(age / 10)::INTEGER * 10 END AS age_band,
       count(DISTINCT cicid) AS arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY port_code, visa_type) AS share
FROM (SELECT *, trunc(i94yr) - trunc(biryear) AS age FROM all_reports)
WHERE cicid IS NOT NULL AND port_code IS NOT NULL
GROUP BY 1, 2, 3
