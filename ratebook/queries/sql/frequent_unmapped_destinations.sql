SELECT destination, count(*) AS approx_lines
FROM unmapped
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM unmapped)
