-- First interim look at which each experiment crosses its bound, under two kinds of bounds.
WITH l AS {{sequential_looks}},
m AS (
  SELECT experiment_id, look, units, z, 'obrien_fleming' AS method, coalesce(abs(z) > 2.024 * sqrt(4.0 / look), false) AS reject FROM l
  UNION ALL
  SELECT experiment_id, look, units, z, 'pocock', coalesce(abs(z) > 2.361, false) FROM l
),
s AS (SELECT experiment_id, method, min(look) AS stop_look FROM m WHERE reject GROUP BY ALL)
SELECT f.experiment_id, f.method, s.stop_look, a.z AS stop_z, f.units AS total_units, coalesce(f.units - a.units, 0) AS units_saved, f.reject AS final_reject
FROM m f LEFT JOIN s USING (experiment_id, method)
     LEFT JOIN m a ON a.experiment_id = f.experiment_id AND a.method = f.method AND a.look = s.stop_look
WHERE f.look = 4
