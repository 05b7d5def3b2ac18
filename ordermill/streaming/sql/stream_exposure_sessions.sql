-- Visits, split wherever a user pauses for over 30 minutes.
WITH gaps AS (
    SELECT *, exposed_at - lag(exposed_at) OVER viewer AS gap
    FROM ${page_views}
    WINDOW viewer AS (PARTITION BY experiment_name, user_id ORDER BY exposed_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER viewer AS visit_no
    FROM gaps
    WINDOW viewer AS (PARTITION BY experiment_name, user_id ORDER BY exposed_at)
)
SELECT experiment_name, user_id, min(exposed_at) AS visit_start, max(exposed_at) AS visit_end,
       count(*) AS view_count
FROM numbered
GROUP BY experiment_name, user_id, visit_no
