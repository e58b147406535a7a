-- builds on: licence_pairs
WITH owned AS (
    SELECT county, year, lower(trim(licensee, ' ')) AS owner FROM licence_pairs
), holdings AS (
    SELECT county, year, owner, count(*) AS held,
           count(*) / sum(count(*)) OVER (PARTITION BY county, year) AS share
    FROM owned WHERE owner <> '' GROUP BY county, year, owner
)
SELECT county, year, sum(held)::BIGINT AS shops, count(*) AS owners,
       first(owner ORDER BY held DESC, owner) AS top_owner,
       max(share) AS top_share, sum(share * share) AS hhi
FROM holdings
GROUP BY ALL
