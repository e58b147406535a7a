-- builds on: licence_pairs
SELECT county, year,
       count(licensee) FILTER (source = 'med') AS med,
       count(licensee) FILTER (source = 'rec') AS rec
FROM licence_pairs
GROUP BY ALL
