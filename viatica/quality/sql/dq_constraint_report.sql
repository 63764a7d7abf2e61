-- The number of raw rows that break each silver constraint.
WITH rules (rule_name, names) AS (
    VALUES ('not_null', ['viagem.id_viagem', 'viagem.nome_orgao_superior', 'pagamento.id_viagem',
                         'pagamento.tipo_pagamento', 'passagem.id_viagem', 'trecho.id_viagem']),
           ('primary_key', ['viagem.id_viagem']),
           ('foreign_key', ['pagamento.id_viagem', 'passagem.id_viagem', 'trecho.id_viagem']),
           ('unique', ['trecho.sequencia_trecho']),
           ('non_negative', ['viagem.valor_diarias', 'pagamento.valor', 'passagem.valor_passagem',
                             'passagem.taxa_servico', 'trecho.numero_diarias']),
           ('decimal_range', ['viagem.valor_diarias', 'viagem.valor_passagens', 'viagem.valor_devolucao',
                              'viagem.valor_outros_gastos', 'pagamento.valor', 'passagem.valor_passagem',
                              'passagem.taxa_servico', 'trecho.numero_diarias'])
), checks AS (
    SELECT 'raw_' || split_part(name, '.', 1) AS table_name, rule_name, split_part(name, '.', 2) AS column_name
    FROM (SELECT rule_name, unnest(names) AS name FROM rules)
), findings AS (
    SELECT table_name, 'not_null' AS rule_name, column_name, nulls + blanks AS found FROM raw_text_profile
    UNION ALL SELECT 'raw_viagem', 'primary_key', 'id_viagem', row_count FROM dq_duplicate_trip_ids
    UNION ALL SELECT 'raw_trecho', 'unique', 'sequencia_trecho', row_count FROM dq_duplicate_leg_sequences
    UNION ALL SELECT table_name, 'foreign_key', 'id_viagem', row_count FROM dq_orphan_children WHERE cause <> 'blank_id'
    UNION ALL SELECT table_name, 'non_negative', column_name, occurrences FROM parse_money_values WHERE parsed < 0
    UNION ALL
    SELECT table_name, 'decimal_range', column_name, occurrences FROM parse_money_values WHERE status = 'overflow'
)
SELECT table_name, rule_name, column_name, row_count AS rows_checked, coalesce(sum(found), 0)::BIGINT AS violations
FROM checks
JOIN raw_text_profile USING (table_name, column_name)
LEFT JOIN findings USING (table_name, rule_name, column_name)
GROUP BY table_name, rule_name, column_name, row_count
