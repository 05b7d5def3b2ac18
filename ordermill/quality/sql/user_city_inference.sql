-- The restaurant city with the most completed orders of each user of unknown city.
WITH winners AS (
    SELECT user_id, city, count(*) AS votes, sum(count(*)) OVER (PARTITION BY user_id) AS all_votes
    FROM food_orders JOIN restaurants USING (restaurant_id)
    WHERE status = 'completed' AND city IS NOT NULL
    GROUP BY user_id, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, city) = 1
)
SELECT user_id, city AS inferred_city, coalesce(votes, 0) AS city_votes,
       coalesce(all_votes, 0)::BIGINT AS total_votes
FROM ${stg_users} LEFT JOIN winners USING (user_id)
WHERE clean_city = 'Unknown'
