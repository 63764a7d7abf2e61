-- Each trip with the counts and totals of its children.
SELECT t.id_viagem, nome_orgao_superior, date_trunc('month', data_inicio)::DATE AS start_month, duracao_dias,
       valor_total, payments.*, tickets.*, legs.*
FROM silver_trips AS t,
LATERAL (
    SELECT count(*) AS qtd_pagamentos, coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_pago
    FROM silver_payments AS p WHERE p.id_viagem = t.id_viagem
) AS payments,
LATERAL (
    SELECT count(*) AS ticket_count,
           coalesce(sum(valor_passagem), 0)::DECIMAL(20, 2) AS fare_total,
           coalesce(sum(taxa_servico), 0)::DECIMAL(20, 2) AS fee_total
    FROM silver_tickets AS k WHERE k.id_viagem = t.id_viagem
) AS tickets,
LATERAL (
    SELECT count(*) AS leg_count,
           coalesce(sum(numero_diarias), 0)::DECIMAL(20, 2) AS per_diem_days,
           count(DISTINCT destino_uf) AS states_visited
    FROM silver_legs AS l WHERE l.id_viagem = t.id_viagem
) AS legs
