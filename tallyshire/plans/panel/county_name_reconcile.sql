WITH known AS (
    SELECT DISTINCT county AS name, trim(replace(lower(county), 'county', ''), ' ') AS b
    FROM population_by_age WHERE county IS NOT NULL
), spellings AS (
    SELECT 'monthly_sales' AS source, county AS spelling FROM monthly_sales
    UNION ALL SELECT 'monthly_tax', county FROM monthly_tax
    UNION ALL SELECT 'county_shapes', name FROM county_shapes
), strangers AS (
    SELECT source, spelling, trim(replace(lower(spelling), 'county', ''), ' ') AS a,
           count(*) AS row_count
    FROM spellings
    WHERE spelling IS NOT NULL AND spelling NOT IN (SELECT name FROM known)
    GROUP BY ALL
)
SELECT source, spelling, row_count, name AS suggestion, (a <> b)::INT AS distance
FROM strangers
LEFT JOIN known ON list_bool_or([
    left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
    FOR i IN generate_series(0, length(a))])
QUALIFY row_number() OVER (PARTITION BY source, spelling ORDER BY distance, name) = 1
