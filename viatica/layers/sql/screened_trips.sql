-- Each trip row converted, with its first fault as [reason, column, raw value].
SELECT t.id_revisao, t.publicado_em, t.operacao,
       t.id_viagem,
       nullif(trim(t.num_proposta, ' '), '') AS num_proposta,
       nullif(trim(t.situacao, ' '), '') AS situacao,
       nullif(trim(t.viagem_urgente, ' '), '') AS viagem_urgente,
       nullif(trim(t.cod_orgao_superior, ' '), '') AS cod_orgao_superior,
       nullif(trim(t.nome_orgao_superior, ' '), '') AS nome_orgao_superior,
       nullif(trim(t.nome_viajante, ' '), '') AS nome_viajante,
       nullif(trim(t.cargo, ' '), '') AS cargo,
       starts.parsed AS data_inicio,
       ends.parsed AS data_fim,
       nullif(trim(t.destinos, ' '), '') AS destinos,
       nullif(trim(t.motivo, ' '), '') AS motivo,
       per_diems.parsed AS valor_diarias,
       fares.parsed AS valor_passagens,
       refund.parsed AS valor_devolucao,
       other.parsed AS valor_outros_gastos,
       (coalesce(per_diems.parsed, 0) + coalesce(fares.parsed, 0) + coalesce(other.parsed, 0)
           - coalesce(refund.parsed, 0))::DECIMAL(12, 2) AS valor_total,
       (ends.parsed - starts.parsed)::INTEGER AS duracao_dias,
       CASE WHEN coalesce(trim(t.id_viagem, ' '), '') = '' THEN ['missing_required', 'id_viagem', t.id_viagem]
            WHEN coalesce(trim(t.nome_orgao_superior, ' '), '') = ''
                THEN ['missing_required', 'nome_orgao_superior', t.nome_orgao_superior]
            WHEN starts.status <> 'ok' THEN ['bad_value', 'data_inicio', t.data_inicio]
            WHEN ends.status <> 'ok' THEN ['bad_value', 'data_fim', t.data_fim]
            WHEN per_diems.status <> 'ok' THEN ['bad_value', 'valor_diarias', t.valor_diarias]
            WHEN fares.status <> 'ok' THEN ['bad_value', 'valor_passagens', t.valor_passagens]
            WHEN refund.status <> 'ok' THEN ['bad_value', 'valor_devolucao', t.valor_devolucao]
            WHEN other.status <> 'ok' THEN ['bad_value', 'valor_outros_gastos', t.valor_outros_gastos]
            WHEN length(t.id_viagem) > 20 THEN ['too_long', 'id_viagem', t.id_viagem]
            WHEN length(trim(t.num_proposta, ' ')) > 20 THEN ['too_long', 'num_proposta', t.num_proposta]
            WHEN length(trim(t.situacao, ' ')) > 50 THEN ['too_long', 'situacao', t.situacao]
            WHEN length(trim(t.viagem_urgente, ' ')) > 5 THEN ['too_long', 'viagem_urgente', t.viagem_urgente]
            WHEN length(trim(t.cod_orgao_superior, ' ')) > 20
                THEN ['too_long', 'cod_orgao_superior', t.cod_orgao_superior]
            WHEN length(trim(t.nome_orgao_superior, ' ')) > 255
                THEN ['too_long', 'nome_orgao_superior', t.nome_orgao_superior]
            WHEN length(trim(t.nome_viajante, ' ')) > 255 THEN ['too_long', 'nome_viajante', t.nome_viajante]
            WHEN length(trim(t.cargo, ' ')) > 255 THEN ['too_long', 'cargo', t.cargo]
            WHEN length(trim(t.destinos, ' ')) > 4000 THEN ['too_long', 'destinos', t.destinos]
            WHEN length(trim(t.motivo, ' ')) > 4000 THEN ['too_long', 'motivo', t.motivo]
            WHEN per_diems.parsed < 0 THEN ['negative', 'valor_diarias', t.valor_diarias]
       END AS fault
FROM trip_rows AS t
LEFT JOIN date_texts AS starts ON starts.raw_text = t.data_inicio
LEFT JOIN date_texts AS ends ON ends.raw_text = t.data_fim
LEFT JOIN money_texts AS per_diems ON per_diems.raw_text = t.valor_diarias
LEFT JOIN money_texts AS fares ON fares.raw_text = t.valor_passagens
LEFT JOIN money_texts AS refund ON refund.raw_text = t.valor_devolucao
LEFT JOIN money_texts AS other ON other.raw_text = t.valor_outros_gastos
