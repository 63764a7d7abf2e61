-- The spellings of trip ids and leg keys that collide when case, accents and trailing spaces are ignored.
WITH keys AS (
    SELECT 'primary_key' AS rule_name, id_viagem, NULL::INTEGER AS sequencia_trecho
    FROM trip_rows WHERE operacao IS DISTINCT FROM 'D'
    UNION ALL
    SELECT 'unique', id_viagem, parsed
    FROM raw_trecho JOIN parse_leg_sequences ON raw_text = sequencia_trecho AND status = 'ok'
), spellings AS (
    SELECT *, count(*) AS row_count FROM keys WHERE trim(id_viagem, ' ') <> '' GROUP BY ALL
)
SELECT rule_name, id_viagem, sequencia_trecho,
       min(id_viagem) OVER clash AS group_label,
       count(*) OVER clash AS group_spellings,
       row_count,
       id_viagem IN (SELECT id_viagem FROM silver_trips) AS in_silver
FROM spellings
WINDOW clash AS (PARTITION BY rule_name, sequencia_trecho, lower(strip_accents(rtrim(id_viagem, ' '))))
QUALIFY group_spellings > 1
