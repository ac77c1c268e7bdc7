SELECT window_end, xway, dir, seg, nov, lav, accident_seg IS NOT NULL AS in_zone,
       if(nov > 50 AND lav < 40 AND NOT in_zone, 2 * (nov - 50) * (nov - 50), 0) AS toll
FROM ${segment_statistics} minutes
LEFT JOIN ${accident_zones} zones USING (window_end, xway, dir, seg)
