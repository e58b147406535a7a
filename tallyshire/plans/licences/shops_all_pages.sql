-- builds on: entries_of_all_pages
SELECT county, year,
       count(*) FILTER (source = 'med') AS med,
       count(*) FILTER (source = 'rec') AS rec
FROM entries_of_all_pages
JOIN (SELECT DISTINCT zip, county FROM zip_codes WHERE county IS NOT NULL) AS directory
  ON directory.zip = coalesce(zip_number, 0)
GROUP BY ALL
