-- builds on: licence_registry
WITH yearly AS (
    SELECT license_num, year, licensee, address, zip
    FROM licence_registry
    WHERE license_num <> ''
    QUALIFY row_number() OVER (PARTITION BY license_num, year ORDER BY file_path, row_idx) = 1
), breaks AS (
    SELECT *, (year - 1, licensee, address, zip) IS DISTINCT FROM
              lag((year, licensee, address, zip)) OVER (PARTITION BY license_num ORDER BY year)
              AS is_new
    FROM yearly
), versions AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY license_num ORDER BY year) AS version FROM breaks
)
SELECT license_num, min(year) AS first_year, max(year) AS last_year, licensee, address, zip,
       max(year) = (SELECT max(year) FROM yearly) AS is_current
FROM versions
GROUP BY license_num, version, licensee, address, zip
