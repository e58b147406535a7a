-- builds on: market_sizes, shops_by_year
WITH counties AS (
    SELECT county, consumers, coalesce(med + rec, 0) AS shops
    FROM market_sizes LEFT JOIN shops_by_year USING (county, year)
    WHERE year = 2018
), density AS (
    SELECT sum(shops) / sum(consumers) FROM counties WHERE shops > 0 AND consumers > 0
)
SELECT *, consumers * (FROM density) AS supportable_shops, consumers * (FROM density) - shops AS gap
FROM counties
