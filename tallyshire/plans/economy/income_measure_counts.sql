SELECT incdesc,
       replace(lower(split_part(incdesc, ' -', 1)), ' ', '_') AS column_name,
       count(*) AS row_count,
       row_number() OVER by_frequency AS position,
       row_number() OVER by_frequency <= 3 AS kept
FROM area_income
WHERE periodyear > 1989 AND incdesc IS NOT NULL
GROUP BY incdesc
WINDOW by_frequency AS (ORDER BY count(*) DESC, incdesc)
