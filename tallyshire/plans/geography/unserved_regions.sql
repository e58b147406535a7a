-- builds on: retail_counties, county_adjacency, expected_consumers_by_year
WITH RECURSIVE unserved AS (
    SELECT code, name, coalesce(expected_consumers, 0) AS consumers
    FROM retail_counties LEFT JOIN expected_consumers_by_year ON county = name AND year = 2018
    WHERE rec = 0
), connected (origin, code) AS (
    SELECT code, code FROM unserved
    UNION
    SELECT origin, neighbour_code
    FROM connected JOIN county_adjacency USING (code)
    WHERE neighbour_code IN (SELECT code FROM unserved)
)
SELECT this.code, this.name, min(other.code) AS region_code, count(*) AS region_counties,
       sum(other.consumers)::BIGINT AS region_consumers
FROM unserved AS this
JOIN connected ON origin = this.code
JOIN unserved AS other ON other.code = connected.code
GROUP BY ALL
