-- The routes with at least a thousandth of all legs between known cities.
SELECT origem_uf, origem_cidade, destino_uf, destino_cidade,
       count(*) AS estimated_legs,
       (sum(count(*)) OVER ())::BIGINT AS total_legs
FROM silver_legs
WHERE origem_cidade IS NOT NULL AND destino_cidade IS NOT NULL
GROUP BY origem_uf, origem_cidade, destino_uf, destino_cidade
QUALIFY estimated_legs * 1000 >= total_legs
