-- The ten states in which most legs end.
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(destino_uf)))::INTEGER AS ranking,
       min(destino_uf) AS uf,
       count(*) AS qtd_trechos
FROM silver_legs
WHERE destino_uf IS NOT NULL
GROUP BY lower(strip_accents(destino_uf))
QUALIFY ranking <= 10
