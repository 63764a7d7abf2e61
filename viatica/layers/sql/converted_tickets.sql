-- Each raw ticket converted, with its first fault when taken alone, as [reason, column, raw value].
SELECT t.id_viagem,
       nullif(trim(t.meio_transporte, ' '), '') AS meio_transporte,
       nullif(trim(t.pais_origem_ida, ' '), '') AS pais_origem_ida,
       nullif(trim(t.uf_origem_ida, ' '), '') AS uf_origem_ida,
       nullif(trim(t.cidade_origem_ida, ' '), '') AS cidade_origem_ida,
       nullif(trim(t.pais_destino_ida, ' '), '') AS pais_destino_ida,
       nullif(trim(t.uf_destino_ida, ' '), '') AS uf_destino_ida,
       nullif(trim(t.cidade_destino_ida, ' '), '') AS cidade_destino_ida,
       fare.parsed AS valor_passagem,
       fee.parsed AS taxa_servico,
       issue.parsed AS data_emissao,
       CASE WHEN coalesce(trim(t.id_viagem, ' '), '') = '' THEN ['missing_required', 'id_viagem', t.id_viagem]
            WHEN fare.status <> 'ok' THEN ['bad_value', 'valor_passagem', t.valor_passagem]
            WHEN fee.status <> 'ok' THEN ['bad_value', 'taxa_servico', t.taxa_servico]
            WHEN issue.status <> 'ok' THEN ['bad_value', 'data_emissao', t.data_emissao]
            WHEN length(trim(t.meio_transporte, ' ')) > 50 THEN ['too_long', 'meio_transporte', t.meio_transporte]
            WHEN length(trim(t.pais_origem_ida, ' ')) > 60 THEN ['too_long', 'pais_origem_ida', t.pais_origem_ida]
            WHEN length(trim(t.uf_origem_ida, ' ')) > 40 THEN ['too_long', 'uf_origem_ida', t.uf_origem_ida]
            WHEN length(trim(t.cidade_origem_ida, ' ')) > 80 THEN ['too_long', 'cidade_origem_ida', t.cidade_origem_ida]
            WHEN length(trim(t.pais_destino_ida, ' ')) > 60 THEN ['too_long', 'pais_destino_ida', t.pais_destino_ida]
            WHEN length(trim(t.uf_destino_ida, ' ')) > 40 THEN ['too_long', 'uf_destino_ida', t.uf_destino_ida]
            WHEN length(trim(t.cidade_destino_ida, ' ')) > 80
                THEN ['too_long', 'cidade_destino_ida', t.cidade_destino_ida]
            WHEN fare.parsed < 0 THEN ['negative', 'valor_passagem', t.valor_passagem]
            WHEN fee.parsed < 0 THEN ['negative', 'taxa_servico', t.taxa_servico]
       END AS fault
FROM raw_passagem AS t
LEFT JOIN money_texts AS fare ON fare.raw_text = t.valor_passagem
LEFT JOIN money_texts AS fee ON fee.raw_text = t.taxa_servico
LEFT JOIN date_texts AS issue ON issue.raw_text = t.data_emissao
