-- The ten travellers on whom each body spent most.
WITH travellers AS (
    SELECT cod_orgao_superior, nome_viajante,
           count(*) AS qtd_viagens,
           sum(valor_total)::DECIMAL(22, 2) AS custo_total,
           sum(valor_total)::DOUBLE / nullif(sum(sum(valor_total)) OVER (PARTITION BY cod_orgao_superior), 0)
               AS body_share
    FROM silver_trips
    GROUP BY cod_orgao_superior, nome_viajante
)
SELECT cod_orgao_superior,
       (row_number() OVER (PARTITION BY cod_orgao_superior ORDER BY custo_total DESC, nome_viajante))::INTEGER
           AS ranking,
       nome_viajante, qtd_viagens, custo_total, body_share
FROM travellers
WHERE nome_viajante IS NOT NULL
QUALIFY ranking <= 10
