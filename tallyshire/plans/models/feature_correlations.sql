-- builds on: modeling_set
WITH measures (name) AS (
    VALUES ('global_total_pop'), ('median_household_income'), ('per_capita_personal_income'),
           ('unemprate'), ('total_expected_consumers'), ('med'), ('rec'), ('total_rev')
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS id, * FROM modeling_set)
    UNPIVOT (figure FOR measure IN (COLUMNS(* EXCLUDE (id, county, year))))
)
SELECT a.name AS column_a, b.name AS column_b,
       if(count(DISTINCT x.figure) > 1 AND count(DISTINCT y.figure) > 1,
          corr(x.figure, y.figure), NULL) AS correlation
FROM measures AS a
JOIN measures AS b ON a.name < b.name
LEFT JOIN cells AS x ON x.measure = a.name
LEFT JOIN cells AS y ON y.measure = b.name AND y.id = x.id
GROUP BY ALL
