-- builds on: market_features
WITH figures AS (
    SELECT county AS name, year, unemprate AS rate, total_expected_consumers / 1000 AS customers
    FROM market_features
    QUALIFY row_number() OVER (PARTITION BY county, year ORDER BY unemprate DESC) = 1
), cells AS (
    SELECT code, year, name, rate, customers, if(customers >= 0, ln(1 + customers), NULL) AS shade
    FROM (SELECT *, unnest(generate_series(2012, 2025))::INT AS year FROM county_shapes)
    LEFT JOIN figures USING (name, year)
    WHERE state = 'co'
), scaled AS (
    SELECT *, min(shade) OVER (PARTITION BY year) AS lo, max(shade) OVER (PARTITION BY year) AS hi
    FROM cells
)
SELECT code, year, name, rate, customers,
       CASE WHEN shade IS NULL THEN NULL
            WHEN hi = lo THEN 0
            ELSE least(5, floor(6 * (shade - lo) / (hi - lo))) END::INT AS colour_class
FROM scaled
