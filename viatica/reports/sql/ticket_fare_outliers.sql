-- The tickets that cost over three times the median of at least five peers.
WITH peers AS (
    SELECT uf_origem_ida, uf_destino_ida, meio_transporte,
           list(valor_passagem ORDER BY valor_passagem)[(count(*) + 1) // 2] AS median_fare,
           count(*) AS peer_count
    FROM silver_tickets
    WHERE valor_passagem > 0
    GROUP BY ALL
)
SELECT id_viagem, uf_origem_ida, uf_destino_ida, meio_transporte, data_emissao, valor_passagem, median_fare, peer_count
FROM silver_tickets JOIN peers USING (uf_origem_ida, uf_destino_ida, meio_transporte)
WHERE peer_count >= 5 AND valor_passagem > 3 * median_fare
