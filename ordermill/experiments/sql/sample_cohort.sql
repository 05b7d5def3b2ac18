-- The users in the lowest 60% of the buckets.
SELECT user_id, (('0x' || md5('exposure:' || user_id)[1:8])::BIGINT % 10000)::INT AS bucket
FROM app_users
WHERE bucket < 6000
