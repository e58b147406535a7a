-- builds on: modeling_set
WITH cells AS (
    FROM (SELECT row_number() OVER () AS id, * FROM modeling_set)
    UNPIVOT (figure FOR measure IN (COLUMNS(* EXCLUDE (id, county, year))))
), bounds AS (
    SELECT measure, min(figure) AS lo, max(figure) AS hi FROM cells WHERE year <> 2018 GROUP BY ALL
), scaled AS (
    SELECT id, county, year, if(year = 2018, 'test', 'train') AS split, measure,
           (figure - lo) / if(hi = lo, 1, hi - lo) AS figure
    FROM cells JOIN bounds USING (measure)
)
SELECT * EXCLUDE (id)
FROM scaled
PIVOT (max(figure) FOR measure IN (
    'global_total_pop', 'median_household_income', 'per_capita_personal_income', 'unemprate',
    'total_expected_consumers', 'med', 'rec', 'total_rev'))
