-- The rows of the three commonest measures from 1990, with the bare county name.
-- builds on: income_measure_counts
SELECT area_income.*, column_name, periodyear AS year,
       regexp_replace(replace(areaname, 'County', ''),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS county
FROM area_income JOIN income_measure_counts USING (incdesc)
WHERE kept AND periodyear > 1989
