-- builds on: annual_sales_tax, market_sizes
WITH ratios AS (
    SELECT county, year, med_sales + rec_sales AS total_rev,
           coalesce(residents, 0) AS global_total_pop,
           coalesce(consumers, 0) AS total_expected_consumers,
           if(residents > 0, total_rev / residents, NULL) AS rev_per_resident,
           if(consumers > 0, total_rev / consumers, NULL) AS rev_per_consumer
    FROM annual_sales_tax LEFT JOIN market_sizes USING (county, year)
)
SELECT *, if(rev_per_resident IS NULL, NULL,
             rank() OVER (PARTITION BY year ORDER BY rev_per_resident DESC NULLS LAST)) AS position
FROM ratios
