-- load dim user
SELECT u.id AS user_id, u.first_name, u.last_name, u.user_name AS username, u.national_id,
       u.created_date AS signup_date, strftime(u.created_date, '%Y%m%d') AS signup_date_key,
       u.last_login AS last_login_date
FROM users u
WHERE EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = u.id AND r.role_id = 4)
