SELECT xway, (row_number() OVER (PARTITION BY xway ORDER BY sum(nov) DESC, dir, seg))::INT AS place,
       dir, seg, count(*) AS n_minutes, sum(nov)::BIGINT AS vehicle_minutes
FROM ${congested_segments}
GROUP BY xway, dir, seg
QUALIFY place <= 5
