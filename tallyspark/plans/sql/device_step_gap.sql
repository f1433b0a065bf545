-- Step reach of ios against android users, each rounded half to even to one decimal.
WITH seg AS {{funnel_by_segment}},
d AS (
  SELECT step_index,
         max(CASE WHEN value = 'ios' THEN round_even(pct * 10, 0) / 10 END) AS ios_pct,
         max(CASE WHEN value = 'android' THEN round_even(pct * 10, 0) / 10 END) AS android_pct
  FROM seg WHERE dimension = 'device' GROUP BY step_index
)
SELECT step_index, ios_pct, android_pct, ios_pct - android_pct AS gap_points, abs(ios_pct - android_pct) > 2 AS flagged
FROM d
