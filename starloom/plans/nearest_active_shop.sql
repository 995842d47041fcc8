-- every pair of an idle and an active shop
WITH
place AS (SELECT id, lat, lon FROM shops WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
recent AS (SELECT DISTINCT shop_id FROM shop_orders
    WHERE shop_id IS NOT NULL AND order_date >= (SELECT max(order_date) FROM shop_orders) - INTERVAL 90 DAY),
pairs AS (
    SELECT a.id AS shop_id, b.id AS nearest_shop_id,
           round(2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))::BIGINT AS distance_m
    FROM place a, place b
    WHERE a.id NOT IN (SELECT shop_id FROM recent) AND b.id IN (SELECT shop_id FROM recent)
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY distance_m, nearest_shop_id) = 1
