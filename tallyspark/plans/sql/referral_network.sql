-- Reach of each referrer, by following every link step by step.
WITH RECURSIVE links AS (
    SELECT DISTINCT u.user_id, u.referrer_user_id AS referrer
    FROM app_users u JOIN app_users r ON r.user_id = u.referrer_user_id
    WHERE u.referrer_user_id <> u.user_id
), reach(start, user_id, steps) AS (
    SELECT referrer, user_id, 1 FROM links
    UNION
    SELECT r.start, l.user_id, r.steps + 1 FROM reach r JOIN links l ON l.referrer = r.user_id
    WHERE l.user_id <> r.start AND r.steps < (SELECT count(*) FROM links)
), nearest AS (
    SELECT start, user_id, min(steps) AS steps FROM reach GROUP BY ALL
)
SELECT n.start AS user_id, count_if(n.steps = 1)::BIGINT AS direct, count(*) AS reached, max(n.steps)::INT AS generations,
       count_if(f.f5 = 1)::BIGINT AS activated
FROM nearest n LEFT JOIN {{funnel_user_flags}} f ON f.user_id = n.user_id
GROUP BY n.start
