SELECT service, destination,
       if(count(DISTINCT param_value) = 1, try_cast(min(param_value)::TEXT AS DECIMAL(10, 4)), NULL)
           AS price,
       count(DISTINCT (element_id, tier)) AS n_cells, count(DISTINCT param_value) AS n_values
FROM covers
WHERE is_live AND param_value IS NOT NULL AND service IS NOT NULL AND destination IS NOT NULL
GROUP BY service, destination
