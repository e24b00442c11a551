-- The open airports with a position on earth.
-- uses: plans/open_airports
SELECT ident, port_code, longitude_text::DOUBLE AS longitude, latitude_text::DOUBLE AS latitude
FROM open_airports
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
