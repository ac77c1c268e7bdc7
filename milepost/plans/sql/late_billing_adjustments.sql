SELECT vid,
       coalesce(live.total_charged, 0) AS live_total,
       coalesce(complete.total_charged, 0) AS final_total,
       final_total - live_total AS adjustment
FROM ${account_totals} complete
FULL JOIN (WITH car_reports AS ${timely_reports} SELECT * FROM ${account_totals}) live USING (vid)
WHERE adjustment <> 0
