-- DuckDB counts edits in bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH candidates AS (
    SELECT DISTINCT upper(country) AS candidate FROM country_readings WHERE country IS NOT NULL
),
unmatched AS (
    SELECT code, country, upper(country) AS name
    FROM country_codes ANTI JOIN candidates ON candidate = upper(country)
    WHERE NOT regexp_matches(upper(country), '^(INVALID|NO COUNTRY CODE|COLLAPSED)')
),
scored AS (
    SELECT code, candidate, greatest(length(name), length(candidate)) AS longer,
           list_distinct(regexp_extract_all(name || candidate, '(?s).')) AS letters,
           array_to_string(letters, '') AS alphabet,
           array_to_string(list_transform(letters, lambda _, n: chr(n::INTEGER)), '') AS bytes,
           levenshtein(translate(name, alphabet, bytes), translate(candidate, alphabet, bytes))
               AS edits
    FROM unmatched
    JOIN candidates ON length(candidate) BETWEEN length(name) / 2 AND length(name) * 2
),
nearest AS (
    SELECT * FROM scored WHERE 4 * edits <= longer
    QUALIFY 1 = row_number() OVER (PARTITION BY code ORDER BY edits, candidate)
)
SELECT code AS country_code, country, candidate AS suggestion, edits::INTEGER AS distance
FROM unmatched LEFT JOIN nearest USING (code)
