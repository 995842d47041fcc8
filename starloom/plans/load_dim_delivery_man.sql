-- load dim delivery man
SELECT u.id AS delivery_man_id, u.first_name, u.last_name, u.qr_code, dc.dist_center_name
FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id
