-- Cost by trip situation, and how many of the trips have each kind of child.
SELECT situacao,
       count(*) AS qtd_viagens,
       sum(valor_total)::DECIMAL(22, 2) AS custo_total,
       count(*) FILTER (id_viagem IN (SELECT id_viagem FROM silver_payments)) AS trips_with_payments,
       count(*) FILTER (id_viagem IN (SELECT id_viagem FROM silver_tickets)) AS trips_with_tickets,
       count(*) FILTER (id_viagem IN (SELECT id_viagem FROM silver_legs)) AS trips_with_legs
FROM silver_trips
GROUP BY situacao
