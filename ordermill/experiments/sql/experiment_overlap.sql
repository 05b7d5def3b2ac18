-- The users of each pair of experiments, by their two variants.
WITH cells AS (
    SELECT a.experiment_name AS experiment_a, b.experiment_name AS experiment_b,
           a.variant AS variant_a, b.variant AS variant_b, count(*) AS user_count
    FROM ${participants} a JOIN ${participants} b USING (user_id)
    WHERE a.experiment_name < b.experiment_name
    GROUP BY ALL
)
SELECT *,
       sum(user_count) OVER (PARTITION BY experiment_a, experiment_b, variant_a)
           * sum(user_count) OVER (PARTITION BY experiment_a, experiment_b, variant_b)
           / sum(user_count) OVER (PARTITION BY experiment_a, experiment_b) AS expected_users
FROM cells
