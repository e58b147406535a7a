WITH points AS (
    SELECT DISTINCT code, lon, lat
    FROM (SELECT code, unnest(lons) AS lon, unnest(lats) AS lat FROM county_shapes)
    WHERE isfinite(lon) AND isfinite(lat)
)
SELECT this.code, other.code AS neighbour_code, count(*) AS shared_points
FROM points AS this JOIN points AS other USING (lon, lat)
WHERE this.code <> other.code
GROUP BY ALL
HAVING count(*) >= 2
