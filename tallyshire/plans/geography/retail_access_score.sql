-- builds on: retail_counties, county_adjacency
SELECT this.code, this.name, this.rec,
       count(other.code) AS neighbours,
       count(*) FILTER (other.rec > 0) AS retail_neighbours,
       coalesce(sum(other.rec), 0)::BIGINT AS neighbour_shops,
       CASE WHEN this.rec > 0 THEN 'local'
            WHEN retail_neighbours > 0 THEN 'adjacent'
            ELSE 'none' END AS access
FROM retail_counties AS this
LEFT JOIN county_adjacency AS border ON border.code = this.code
LEFT JOIN retail_counties AS other ON other.code = border.neighbour_code
GROUP BY this.code, this.name, this.rec
