-- Identity-check completion among users who started it, per age group.
WITH flags AS {{funnel_user_flags}}
SELECT age_group, CAST(count(*) AS BIGINT) AS started, CAST(sum(f3) AS BIGINT) AS completed,
       sum(f3) / count(*) AS rate
FROM flags WHERE f2 = 1 GROUP BY age_group
