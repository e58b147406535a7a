-- builds on: income_by_area
SELECT * EXCLUDE (areatyname, stateabbrv, areaname, area)
FROM income_by_area
WHERE areatyname = 'County'
