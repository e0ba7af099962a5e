-- One unbounded range per distinct device: 'All data' for v3, 'All data v4' (stationary) for v4.
SELECT DISTINCT 'All data' AS experiment_name, id AS device_id, 'HourlyV3' AS loader, true AS mobile FROM readings_v3
UNION ALL
SELECT DISTINCT 'All data v4' AS experiment_name, id AS device_id, 'HourlyV4' AS loader, false AS mobile FROM readings_v4
