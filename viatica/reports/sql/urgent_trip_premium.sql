-- The mean cost of each body's urgent trips beside that of its others.
SELECT cod_orgao_superior,
       count(*) AS qtd_viagens,
       count(*) FILTER (upper(viagem_urgente) = 'SIM') AS urgent_trips,
       avg(valor_total) FILTER (upper(viagem_urgente) = 'SIM') AS urgent_mean,
       avg(valor_total) FILTER (upper(viagem_urgente) IS DISTINCT FROM 'SIM') AS regular_mean,
       urgent_mean / nullif(regular_mean, 0) AS premium
FROM silver_trips
GROUP BY cod_orgao_superior
