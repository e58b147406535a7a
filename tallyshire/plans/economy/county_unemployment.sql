-- builds on: final_county_labour
SELECT county, periodyear AS year, laborforce, emp, unemp, unemprate
FROM final_county_labour
WHERE periodtype = 1 AND periodyear IS NOT NULL
