-- Hours from install to first transaction for converters, per channel, ranked by median.
WITH flags AS {{funnel_user_flags}},
h AS (SELECT channel, (epoch_us(t5) - epoch_us(t0)) / 3.6e9 AS hours FROM flags WHERE f5 = 1),
s AS (
  SELECT channel, CAST(count(*) AS BIGINT) AS n, quantile_cont(hours, 0.5) AS median_h, avg(hours) AS mean_h,
         quantile_cont(hours, 0.25) AS p25_h, quantile_cont(hours, 0.75) AS p75_h
  FROM h GROUP BY channel
)
SELECT channel, n, median_h, mean_h, p25_h, p75_h,
       CAST(row_number() OVER (ORDER BY median_h, channel) AS INTEGER) AS median_rank,
       max(median_h) OVER () / min(median_h) OVER () AS slow_fast_ratio
FROM s
