-- Tickets and mean fare per body and days between issue and departure.
SELECT cod_orgao_superior,
       CASE WHEN data_inicio - data_emissao IS NULL THEN 'unknown'
            WHEN data_inicio - data_emissao < 0 THEN 'after_start'
            WHEN data_inicio - data_emissao <= 2 THEN '0-2'
            WHEN data_inicio - data_emissao <= 9 THEN '3-9'
            WHEN data_inicio - data_emissao <= 29 THEN '10-29'
            ELSE '30+' END AS band,
       count(*) AS ticket_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cod_orgao_superior) AS body_share,
       avg(valor_passagem) AS mean_fare
FROM silver_tickets JOIN silver_trips USING (id_viagem)
GROUP BY cod_orgao_superior, band
