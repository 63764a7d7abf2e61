-- Each payment row converted, with its first fault when taken alone, as [reason, column, raw value].
SELECT p.id_lancamento, p.lancado_em,
       p.id_viagem,
       nullif(trim(p.num_proposta, ' '), '') AS num_proposta,
       nullif(trim(p.nome_orgao_pagador, ' '), '') AS nome_orgao_pagador,
       nullif(trim(p.nome_ug_pagadora, ' '), '') AS nome_ug_pagadora,
       nullif(trim(p.tipo_pagamento, ' '), '') AS tipo_pagamento,
       amount.parsed AS valor,
       nullif(trim(p.cod_orgao_superior, ' '), '') AS paying_body,
       CASE WHEN coalesce(trim(p.id_viagem, ' '), '') = '' THEN ['missing_required', 'id_viagem', p.id_viagem]
            WHEN coalesce(trim(p.tipo_pagamento, ' '), '') = ''
                THEN ['missing_required', 'tipo_pagamento', p.tipo_pagamento]
            WHEN amount.status <> 'ok' THEN ['bad_value', 'valor', p.valor]
            WHEN length(trim(p.num_proposta, ' ')) > 20 THEN ['too_long', 'num_proposta', p.num_proposta]
            WHEN length(trim(p.nome_orgao_pagador, ' ')) > 255
                THEN ['too_long', 'nome_orgao_pagador', p.nome_orgao_pagador]
            WHEN length(trim(p.nome_ug_pagadora, ' ')) > 255 THEN ['too_long', 'nome_ug_pagadora', p.nome_ug_pagadora]
            WHEN length(trim(p.tipo_pagamento, ' ')) > 50 THEN ['too_long', 'tipo_pagamento', p.tipo_pagamento]
            WHEN amount.parsed < 0 THEN ['negative', 'valor', p.valor]
       END AS fault
FROM payment_rows AS p
LEFT JOIN money_texts AS amount ON amount.raw_text = p.valor
