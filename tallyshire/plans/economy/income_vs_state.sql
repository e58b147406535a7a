-- builds on: common_income
WITH usable AS (
    FROM common_income WHERE stateabbrv IS NOT NULL AND areaname IS NOT NULL AND income IS NOT NULL
), counties AS (
    SELECT stateabbrv, county, year, incdesc, avg(income) AS county_value
    FROM usable WHERE areatyname = 'County' GROUP BY ALL
), states AS (
    SELECT stateabbrv, year, incdesc, avg(income) AS state_value
    FROM usable WHERE areatyname = 'State' GROUP BY ALL
)
SELECT counties.*, state_value, county_value / nullif(state_value, 0) AS ratio
FROM counties LEFT JOIN states USING (stateabbrv, year, incdesc)
