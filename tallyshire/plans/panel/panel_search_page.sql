-- Page 2 of the search for "OR 201", by retail sales from the top.
-- builds on: county_year_panel
WITH searchable AS (
    SELECT panel,
           [UNPACK(COLUMNS(lambda name: name NOT SIMILAR TO 'consumer_fraction_.*|unemprate')
                   ::VARCHAR)] AS texts
    FROM county_year_panel AS panel
)
SELECT row_number() OVER (ORDER BY panel.rec_sales DESC, panel) AS position,
       count(*) OVER () AS hits, panel.*
FROM searchable
WHERE list_bool_or([regexp_matches(text, '[Oo][Rr]') FOR text IN texts])
  AND list_bool_or([contains(text, '201') FOR text IN texts])
QUALIFY position BETWEEN 11 AND 20
