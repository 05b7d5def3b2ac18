-- Each purchase with its user's views in the hour up to it.
WITH views AS (FROM experiment_exposures WHERE experiment_name = 'exp_main')
SELECT order_id, p.user_id, count(v.exposure_id) AS view_count,
       first(v.exposure_id ORDER BY v.exposed_at DESC, v.exposure_id DESC) AS exposure_id,
       max(v.exposed_at) AS exposed_at
FROM ${purchases} p LEFT JOIN views v ON v.user_id = p.user_id
    AND v.exposed_at BETWEEN order_timestamp - INTERVAL 60 MINUTE AND order_timestamp
GROUP BY ALL
