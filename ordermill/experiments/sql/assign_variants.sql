-- Each user's variant, from the MD5 digest of the experiment's name and their id.
SELECT user_id, 'exp_next' AS experiment_name,
       if(('0x' || md5('exp_next:' || user_id)[1:8])::BIGINT % 10000 < 5000, 'treatment', 'control')
           AS variant,
       TIMESTAMP '2024-07-01' AS assigned_at
FROM app_users
