-- User dimensions lower-cased, white space kept.
SELECT user_id, lower(channel) AS channel, lower(device) AS device, lower(age_group) AS age_group,
       lower(country) AS country
FROM app_users
