-- Each arm's size against control's.
WITH arms AS (SELECT experiment_name, variant, count(*) AS users FROM ${participants} GROUP BY ALL)
SELECT experiment_name, v.variant, v.users AS variant_users, coalesce(c.users, 0) AS control_users,
       pow(variant_users - control_users, 2) / (variant_users + control_users) AS chi_square,
       chi_square > 10.828 AS is_mismatch
FROM arms v LEFT JOIN (FROM arms WHERE variant = 'control') c USING (experiment_name)
WHERE v.variant <> 'control'
