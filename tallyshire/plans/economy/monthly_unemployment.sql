SELECT stateabbrv, areatyname, areaname, area, make_date(periodyear, period, 1) AS month_start,
       adjusted, prelim, laborforce, emp, unemp, unemprate
FROM area_unemployment
WHERE periodtype = 3 AND periodyear BETWEEN 1000 AND 9999 AND period BETWEEN 1 AND 12
