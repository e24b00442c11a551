-- Places more than a degree of latitude apart are more than 50 km apart.
-- uses: insights/usable_airports
WITH pairs AS (
    SELECT a.ident, b.ident AS other,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM usable_airports AS a
    JOIN usable_airports AS b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.port_code IS NOT NULL AND a.ident <> b.ident
)
SELECT ident, port_code, count(other) AS neighbours,
       first(other ORDER BY km, other) AS nearest_ident, min(km) AS nearest_km
FROM usable_airports
LEFT JOIN (SELECT * FROM pairs WHERE km <= 50) USING (ident)
WHERE port_code IS NOT NULL
GROUP BY ident, port_code
