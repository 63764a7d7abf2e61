-- Fare benchmarks per route and mode.
SELECT uf_origem_ida, cidade_origem_ida, uf_destino_ida, cidade_destino_ida, meio_transporte,
       count(*) AS ticket_count,
       min(valor_passagem) AS min_fare,
       list(valor_passagem ORDER BY valor_passagem)[(count(*) + 1) // 2] AS median_fare,
       max(valor_passagem) AS max_fare,
       sum(valor_passagem)::DECIMAL(20, 2) AS fare_total,
       coalesce(sum(taxa_servico), 0)::DECIMAL(20, 2) AS fee_total
FROM silver_tickets
WHERE valor_passagem > 0 AND cidade_origem_ida IS NOT NULL AND cidade_destino_ida IS NOT NULL
GROUP BY ALL
