-- Per body, the trips after all revisions, with the raw children and the postings that are faultless against them.
WITH payments AS (
    SELECT id_viagem, count(*) AS payments, sum(valor) AS paid FROM converted_payments WHERE fault IS NULL GROUP BY ALL
), tickets AS (
    SELECT id_viagem, count(*) AS tickets FROM converted_tickets WHERE fault IS NULL GROUP BY ALL
), leg_keys AS (
    SELECT id_viagem, if(sequencia_trecho IS NULL, count(*), (count(DISTINCT to_json(l)::VARCHAR) = 1)::INT) AS legs
    FROM converted_legs AS l WHERE fault IS NULL GROUP BY id_viagem, sequencia_trecho
), legs AS (
    SELECT id_viagem, sum(legs) AS legs FROM leg_keys GROUP BY ALL
)
SELECT min(nome_orgao_superior) AS orgao,
       count(*) AS qtd_viagens,
       sum(valor_total)::DECIMAL(22, 2) AS custo_total,
       coalesce(sum(payments.payments), 0)::BIGINT AS qtd_pagamentos,
       sum(paid)::DECIMAL(20, 2) AS total_pago,
       coalesce(sum(tickets.tickets), 0)::BIGINT AS ticket_count,
       coalesce(sum(legs.legs), 0)::BIGINT AS leg_count
FROM trip_revisions_upsert
LEFT JOIN payments USING (id_viagem)
LEFT JOIN tickets USING (id_viagem)
LEFT JOIN legs USING (id_viagem)
GROUP BY lower(strip_accents(nome_orgao_superior))
