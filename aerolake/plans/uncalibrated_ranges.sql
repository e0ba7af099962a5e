-- Calibrated ranges (also inside Precomputed) whose device lacks a named NO2 or PM10 model.
WITH r AS (
  SELECT range_id, device_id,
         CASE WHEN loader = 'Precomputed' THEN json_extract_string(loader_args, '$.kwargs.loader') ELSE loader END AS kind,
         CASE WHEN loader = 'Precomputed' THEN json_extract_string(loader_args, '$.kwargs.kwargs.no2_models')
              ELSE json_extract_string(loader_args, '$.kwargs.no2_models') END AS no2m,
         CASE WHEN loader = 'Precomputed' THEN json_extract_string(loader_args, '$.kwargs.kwargs.pm10_models')
              ELSE json_extract_string(loader_args, '$.kwargs.pm10_models') END AS pm10m
  FROM device_ranges),
f AS (
  SELECT range_id, device_id,
         EXISTS (SELECT 1 FROM calib_models m WHERE m.model_set = r.no2m AND m.device_id = r.device_id
                 AND m.species = 'NO2') AS has_no2_model,
         EXISTS (SELECT 1 FROM calib_models m WHERE m.model_set = r.pm10m AND m.device_id = r.device_id
                 AND m.species = 'PM10') AS has_pm10_model
  FROM r WHERE kind = 'HourlyV4Calibrated')
SELECT * FROM f WHERE NOT (has_no2_model AND has_pm10_model)
