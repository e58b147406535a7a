-- The final labour figures of counties, with the bare county name.
SELECT *,
       regexp_replace(replace(areaname, 'County', ''),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS county
FROM area_unemployment
WHERE areatyname = 'County' AND prelim = 0 AND areaname IS NOT NULL
