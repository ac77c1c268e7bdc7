WITH sightings AS (
  SELECT (floor(time_s / 60) * 60 + 60)::INT AS window_end, xway, dir, seg, vid,
         min(arrival_s) AS first_arrival_s
  FROM ${positions}
  GROUP BY ALL
)
SELECT window_end, xway, dir, seg, count(*) AS nov, max(first_arrival_s) AS settled_s
FROM sightings
GROUP BY ALL
