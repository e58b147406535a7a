-- builds on: map_layers_all_years
SELECT code, name, lons AS x, lats AS y, rate, customers, colour_class
FROM map_layers_all_years JOIN county_shapes USING (code, name)
WHERE year = 2018
