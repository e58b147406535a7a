-- builds on: annual_sales_tax, market_sizes
WITH points AS (
    SELECT county, year, residents FROM market_sizes WHERE residents > 0
    UNION ALL BY NAME
    SELECT county, year, med_sales + rec_sales AS sales FROM annual_sales_tax WHERE sales > 0
), aimed AS (
    SELECT *, unnest([2023, 2028]) AS target_year FROM points WHERE year <= 2018
)
SELECT county, target_year,
       if(count(residents) < 2, NULL, greatest(regr_intercept(residents, year - target_year), 0))
           AS population,
       if(count(sales) < 2, NULL, greatest(regr_intercept(sales, year - target_year), 0))
           AS revenue
FROM aimed
GROUP BY county, target_year
