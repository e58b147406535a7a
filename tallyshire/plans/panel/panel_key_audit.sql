-- builds on: county_year_panel
WITH tagged AS (
    SELECT county, year, 'population' AS source FROM population_profile
    UNION ALL SELECT county, year, 'income' FROM county_income
    UNION ALL SELECT county, year, 'revenue' FROM annual_sales_tax
    UNION ALL SELECT county, year, 'labour' FROM county_unemployment
    UNION ALL SELECT county, year, 'shop' FROM shops_by_year
    UNION ALL SELECT county, year, NULL FROM county_year_panel
)
SELECT county, year,
       count(*) FILTER (source = 'population') AS population_rows,
       count(*) FILTER (source = 'income') AS income_rows,
       count(*) FILTER (source = 'revenue') AS revenue_rows,
       count(*) FILTER (source = 'labour') AS labour_rows,
       count(*) FILTER (source = 'shop') AS shop_rows,
       count(DISTINCT source)::INT AS sources,
       count(*) FILTER (source IS NULL) AS panel_rows
FROM tagged
GROUP BY ALL
