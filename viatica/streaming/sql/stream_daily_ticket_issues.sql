-- Ticket totals per day of issue and mode.
SELECT data_emissao, meio_transporte,
       count(*) AS ticket_count,
       coalesce(sum(valor_passagem), 0)::DECIMAL(20, 2) AS fare_total,
       coalesce(sum(taxa_servico), 0)::DECIMAL(20, 2) AS fee_total,
       max(valor_passagem) AS max_fare
FROM silver_tickets
WHERE data_emissao IS NOT NULL
GROUP BY data_emissao, meio_transporte
