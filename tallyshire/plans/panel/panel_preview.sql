-- builds on: county_year_panel
SELECT row_number() OVER (ORDER BY panel) AS position, *
FROM county_year_panel AS panel
QUALIFY position <= 50 OR position > count(*) OVER () - 50
