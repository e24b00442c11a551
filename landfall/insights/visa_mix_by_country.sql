SELECT i94cit AS country_code, country, count(DISTINCT cicid) AS arrivals,
       count(DISTINCT cicid) FILTER (i94visa = 1) AS business,
       count(DISTINCT cicid) FILTER (i94visa = 2) AS pleasure,
       count(DISTINCT cicid) FILTER (i94visa = 3) AS student,
       count(DISTINCT cicid) FILTER (i94visa IS NULL) AS not_reported,
       count(DISTINCT cicid) FILTER (i94visa NOT IN (1, 2, 3)) AS "unknown",
       pleasure / arrivals AS pleasure_share
FROM raw_arrivals LEFT JOIN country_codes ON code = i94cit
WHERE cicid IS NOT NULL AND i94cit IS NOT NULL
GROUP BY i94cit, country
