-- builds on: income_by_area
SELECT * EXCLUDE (areatyname, county) FROM income_by_area WHERE areatyname = 'State'
