-- The label and main figure of each row of the eight headline reports.
WITH answers AS (
    SELECT 'top_bodies_by_cost' AS report, ranking, orgao AS label, custo_total AS figure FROM top_bodies_by_cost
    UNION ALL SELECT 'top_destinations_by_mean_cost', ranking, destino, custo_medio FROM top_destinations_by_mean_cost
    UNION ALL SELECT 'longest_trip', 1, id_viagem, duracao_dias FROM longest_trip
    UNION ALL SELECT 'longest_trips_with_cost', ranking, id_viagem, valor_total FROM longest_trips_with_cost
    UNION ALL SELECT 'top_paying_bodies', ranking, orgao, total_pago FROM top_paying_bodies
    UNION ALL SELECT 'mean_payment_by_type', ranking, tipo, valor_medio FROM mean_payment_by_type
    UNION ALL SELECT 'legs_by_mode', ranking, meio, qtd_trechos FROM legs_by_mode
    UNION ALL SELECT 'top_destination_states', ranking, uf, qtd_trechos FROM top_destination_states
)
SELECT report, ranking, label, figure::DECIMAL(26, 6) AS figure FROM answers
