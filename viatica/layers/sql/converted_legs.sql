-- Each raw leg converted, with its first fault when taken alone, as [reason, column, raw value].
SELECT l.id_viagem,
       number.parsed AS sequencia_trecho,
       departure.parsed AS origem_data,
       nullif(trim(l.origem_uf, ' '), '') AS origem_uf,
       nullif(trim(l.origem_cidade, ' '), '') AS origem_cidade,
       arrival.parsed AS destino_data,
       nullif(trim(l.destino_uf, ' '), '') AS destino_uf,
       nullif(trim(l.destino_cidade, ' '), '') AS destino_cidade,
       nullif(trim(l.meio_transporte, ' '), '') AS meio_transporte,
       per_diems.parsed AS numero_diarias,
       CASE WHEN coalesce(trim(l.id_viagem, ' '), '') = '' THEN ['missing_required', 'id_viagem', l.id_viagem]
            WHEN number.status NOT IN ('ok', 'blank') THEN ['bad_value', 'sequencia_trecho', l.sequencia_trecho]
            WHEN departure.status <> 'ok' THEN ['bad_value', 'origem_data', l.origem_data]
            WHEN arrival.status <> 'ok' THEN ['bad_value', 'destino_data', l.destino_data]
            WHEN per_diems.status <> 'ok' THEN ['bad_value', 'numero_diarias', l.numero_diarias]
            WHEN length(trim(l.origem_uf, ' ')) > 40 THEN ['too_long', 'origem_uf', l.origem_uf]
            WHEN length(trim(l.origem_cidade, ' ')) > 80 THEN ['too_long', 'origem_cidade', l.origem_cidade]
            WHEN length(trim(l.destino_uf, ' ')) > 40 THEN ['too_long', 'destino_uf', l.destino_uf]
            WHEN length(trim(l.destino_cidade, ' ')) > 80 THEN ['too_long', 'destino_cidade', l.destino_cidade]
            WHEN length(trim(l.meio_transporte, ' ')) > 50 THEN ['too_long', 'meio_transporte', l.meio_transporte]
            WHEN per_diems.parsed < 0 THEN ['negative', 'numero_diarias', l.numero_diarias]
       END AS fault
FROM raw_trecho AS l
LEFT JOIN parse_leg_sequences AS number ON number.raw_text = l.sequencia_trecho
LEFT JOIN date_texts AS departure ON departure.raw_text = l.origem_data
LEFT JOIN date_texts AS arrival ON arrival.raw_text = l.destino_data
LEFT JOIN money_texts AS per_diems ON per_diems.raw_text = l.numero_diarias
