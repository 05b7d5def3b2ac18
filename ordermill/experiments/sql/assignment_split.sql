-- Each arm's share of the users who ordered.
WITH users AS (SELECT DISTINCT exp_variant, user_id FROM ${main_orders})
SELECT exp_variant, count(*) AS assigned_users,
       round_even(10000 * count(*) / (SELECT count(*) FROM users), 0) / 10000 AS assignment_share
FROM users
GROUP BY exp_variant
