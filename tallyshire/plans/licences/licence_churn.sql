-- builds on: licence_pairs
WITH listed AS (
    SELECT DISTINCT county, source, year, license_num, true AS this_year
    FROM licence_pairs WHERE license_num <> ''
), carried AS (
    SELECT county, source, year + 1 AS year, license_num, true AS last_year FROM listed
)
SELECT county, source, year,
       count(*) FILTER (last_year IS NULL) AS opened,
       count(*) FILTER (this_year AND last_year) AS continued,
       count(*) FILTER (this_year IS NULL) AS closed
FROM listed FULL JOIN carried USING (county, source, year, license_num)
WHERE year IN (SELECT year FROM listed INTERSECT SELECT year FROM carried)
GROUP BY ALL
