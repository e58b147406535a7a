-- builds on: retail_counties, county_adjacency
WITH RECURSIVE reached (code, hops, nearest_code) USING KEY (code) AS (
    SELECT code, 0, code FROM retail_counties WHERE rec > 0
    UNION ALL
    SELECT neighbour_code, min(hops) + 1, min(nearest_code)
    FROM reached JOIN county_adjacency USING (code)
    WHERE neighbour_code IN (SELECT code FROM retail_counties)
      AND neighbour_code NOT IN (SELECT code FROM recurring.reached)
    GROUP BY neighbour_code
)
SELECT code, name, hops, nearest_code FROM retail_counties LEFT JOIN reached USING (code)
