-- builds on: panel_with_gaps
SELECT year, measure, count(*) AS row_count,
       count(*) FILTER (figure IS NULL) AS missing,
       count(*) FILTER (figure = 0) AS zeros
FROM panel_with_gaps
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (county, year))))
GROUP BY ALL
