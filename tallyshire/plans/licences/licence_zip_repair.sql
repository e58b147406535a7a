-- builds on: licence_registry, licence_zip_rejects
WITH clues AS (
    SELECT file_path, row_idx, nullif(lower(trim(city, ' ')), '') AS town,
           regexp_extract(zip, '^[ \t-\r]*([0-9]*)', 1) AS digits
    FROM licence_registry SEMI JOIN licence_zip_rejects USING (file_path, row_idx)
), by_zip AS (
    SELECT zip, min(county) AS zip_county
    FROM zip_codes GROUP BY ALL HAVING count(DISTINCT county) = 1
), by_town AS (
    SELECT lower(trim(city, ' ')) AS town, min(county) AS town_county
    FROM zip_codes GROUP BY ALL HAVING count(DISTINCT county) = 1
)
SELECT file_path, row_idx, coalesce(zip_county, town_county) AS county,
       CASE WHEN zip_county IS NOT NULL THEN 'digits'
            WHEN town_county IS NOT NULL THEN 'city'
            ELSE 'none' END AS method
FROM clues
LEFT JOIN by_zip ON zip = if(length(digits) BETWEEN 1 AND 15, digits, NULL)::BIGINT
LEFT JOIN by_town USING (town)
