-- The trips whose payments or tickets do not add up to what they state.
SELECT id_viagem, valor_total, total_pago,
       (total_pago - valor_total)::DECIMAL(22, 2) AS payment_gap,
       (fare_total + fee_total)::DECIMAL(22, 2) AS ticket_total,
       (ticket_total - coalesce(valor_passagens, 0))::DECIMAL(22, 2) AS ticket_gap,
       coalesce(payment_gap <> 0 AND payment_gap = valor_devolucao, false) AS refund_explains
FROM trip_fact_table JOIN silver_trips USING (id_viagem, valor_total)
WHERE payment_gap <> 0 OR ticket_gap <> 0
