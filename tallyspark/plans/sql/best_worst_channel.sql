-- Channels with the highest and lowest activation rate (ties to the first name).
WITH flags AS {{funnel_user_flags}},
rates AS (SELECT channel, avg(f5) AS rate FROM flags WHERE channel IS NOT NULL GROUP BY channel),
best AS (SELECT channel, rate FROM rates ORDER BY rate DESC, channel LIMIT 1),
worst AS (SELECT channel, rate FROM rates ORDER BY rate ASC, channel LIMIT 1)
SELECT best.channel AS best_channel, best.rate AS best_rate, worst.channel AS worst_channel, worst.rate AS worst_rate,
       100.0 * (best.rate - worst.rate) AS gap_points,
       CASE WHEN worst.rate = 0 THEN NULL ELSE best.rate / worst.rate END AS ratio
FROM best CROSS JOIN worst
