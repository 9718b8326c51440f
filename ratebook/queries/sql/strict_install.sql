WITH offered AS (
  SELECT DISTINCT nullif(service, '') AS s, nullif(destination, '') AS d,
         nullif(package_code, '') AS p, nullif(service_code, '') AS c, nullif(zone_name, '') AS z,
         nullif(band_name, '') AS b, nullif(usage_code, '') AS u, nullif(rate_type_code, '') AS r, tier
  FROM price_mapping
), faults AS (
  SELECT CASE
    WHEN p || c || z || b || u || r || tier IS NULL THEN 'missing'
    WHEN greatest(length(s), length(d)) > 128 OR greatest(length(z), length(b)) > 30
      OR greatest(length(p), length(c), length(u), length(r)) > 10 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY p, c, z, b, u, r, tier) > 1 THEN 'duplicate' END AS fault
  FROM offered
)
SELECT 1 AS attempt, count(fault) = 0 AS installed,
       count(*) FILTER (fault = 'missing') AS n_missing,
       count(*) FILTER (fault = 'too_long') AS n_too_long,
       count(*) FILTER (fault = 'duplicate') AS n_duplicate,
       if(count(fault) = 0, count(*), NULL) AS n_mapping,
       if(count(fault) = 0, 0, (SELECT count(*) FROM price_batches)) AS n_batches,
       if(count(fault) = 0, 0, (SELECT count(*) FROM price_lines)) AS n_lines,
       if(count(fault) = 0, 0::BIGINT, NULL) AS n_history
FROM faults
UNION ALL
SELECT 2, true, 0, 0, 0, count(*) - count(fault), 0, 0, 0 FROM faults
