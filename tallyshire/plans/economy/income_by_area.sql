-- One column per measure for every area and year.
-- builds on: common_income
SELECT areatyname, stateabbrv, areaname, area, county, year,
       sum(coalesce(income, 0)) FILTER (column_name = 'median_household_income')::BIGINT
           AS median_household_income,
       sum(coalesce(income, 0)) FILTER (column_name = 'per_capita_personal_income')::BIGINT
           AS per_capita_personal_income,
       sum(coalesce(income, 0)) FILTER (column_name = 'total_personal_income')::BIGINT
           AS total_personal_income
FROM common_income
WHERE stateabbrv IS NOT NULL AND areaname IS NOT NULL AND area IS NOT NULL
GROUP BY ALL
