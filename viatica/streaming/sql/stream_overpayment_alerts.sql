-- The first posting that takes each trip's total paid above its net cost.
WITH paid AS (
    SELECT id_viagem, valor_total, total_pago AS paid_before, id_lancamento, lancado_em,
           total_pago + sum(coalesce(valor, 0)) OVER (PARTITION BY id_viagem) AS paid_after,
           total_pago + sum(coalesce(valor, 0)) OVER (PARTITION BY id_viagem ORDER BY lancado_em, id_lancamento)
               AS so_far
    FROM late_payments_append JOIN trip_fact_table USING (id_viagem)
)
SELECT id_viagem, valor_total, paid_before, paid_after::DECIMAL(20, 2) AS paid_after, id_lancamento, lancado_em
FROM paid
WHERE paid_before <= valor_total AND so_far > valor_total
QUALIFY row_number() OVER (PARTITION BY id_viagem ORDER BY lancado_em, id_lancamento) = 1
