-- The home state's shapes with their retail shops of 2018.
-- builds on: shops_by_year
SELECT code, name, coalesce(rec, 0) AS rec
FROM county_shapes LEFT JOIN shops_by_year ON county = name AND year = 2018
WHERE state = 'co'
