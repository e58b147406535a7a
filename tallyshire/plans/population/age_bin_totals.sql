-- Headcounts for every combination of county, year and age bin.
WITH bins (age_bin, youngest, oldest, rate) AS (
    VALUES ('<18', 0, 18, 0.00), ('18-29', 19, 29, 0.24), ('30-49', 30, 49, 0.13),
           ('50-64', 50, 65, 0.11), ('65+', 66, 120, 0.06)
), grid AS (
    FROM (SELECT DISTINCT county FROM population_by_age WHERE county IS NOT NULL),
         (SELECT DISTINCT year FROM population_by_age WHERE year IS NOT NULL),
         bins
)
SELECT grid.county, grid.year, age_bin, rate,
       coalesce(sum(male_population), 0)::BIGINT AS male,
       coalesce(sum(female_population), 0)::BIGINT AS female,
       coalesce(sum(total_population), 0)::BIGINT AS total
FROM grid
LEFT JOIN population_by_age AS people
       ON people.county = grid.county AND people.year = grid.year
      AND age BETWEEN youngest AND oldest
GROUP BY ALL
