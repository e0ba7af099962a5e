-- Every (root experiment, path, concrete range), walking proxy experiments without re-entering one on the path.
WITH RECURSIVE edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT experiment_id AS src, unnest(CAST(json_extract(loader_args, '$.kwargs.experiment_ids') AS BIGINT[])) AS dst
    FROM device_ranges WHERE loader = 'Proxy') WHERE dst IS NOT NULL),
walk(root, path, e) AS (
  SELECT DISTINCT experiment_id, [experiment_id], experiment_id FROM device_ranges
  UNION ALL
  SELECT w.root, list_append(w.path, x.dst), x.dst FROM walk w JOIN edges x ON w.e = x.src
  WHERE NOT list_contains(w.path, x.dst))
SELECT w.root AS root_experiment_id, w.path, r.range_id
FROM walk w JOIN device_ranges r ON r.experiment_id = w.e AND r.loader <> 'Proxy'
