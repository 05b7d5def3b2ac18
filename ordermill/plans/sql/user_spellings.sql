-- Users with their city stripped of outer spaces and with A-Z lower-cased.
SELECT *,
       translate(trim(city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS spelling
FROM app_users
