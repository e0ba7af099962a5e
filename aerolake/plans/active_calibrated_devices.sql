-- v3 devices seen in the two days before the newest reading that have a 'v3-linear' model.
SELECT id FROM readings_v3 WHERE timestamp > (SELECT max(timestamp) FROM readings_v3) - INTERVAL 2 DAY
INTERSECT
SELECT device_id AS id FROM calib_models WHERE model_set = 'v3-linear'
