-- Views, viewers and first-time viewers by experiment, variant and day.
SELECT experiment_name, variant, v.exposed_at::DATE AS exposure_date, count(*) AS view_count,
       count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (v.exposed_at = f.exposed_at) AS new_viewers
FROM ${page_views} v
JOIN ${first_exposures} f USING (experiment_name, user_id)
LEFT JOIN ${first_assignments} USING (experiment_name, user_id)
GROUP BY ALL
