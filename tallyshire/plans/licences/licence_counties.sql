-- builds on: licence_pairs
SELECT *, count(*) AS listings FROM licence_pairs GROUP BY ALL
