-- Onboarding steps in four-week windows that begin every Monday, from the daily counts.
SELECT CAST(date_trunc('week', day) - to_days(CAST(7 * k AS INTEGER)) AS DATE) AS window_start,
       sum(s0)::BIGINT AS s0, sum(s1)::BIGINT AS s1, sum(s2)::BIGINT AS s2, sum(s3)::BIGINT AS s3, sum(s4)::BIGINT AS s4, sum(s5)::BIGINT AS s5,
       sum(s5) / sum(s0) AS rate_5
FROM {{stream_funnel_monitor}}, range(4) t(k) GROUP BY window_start
