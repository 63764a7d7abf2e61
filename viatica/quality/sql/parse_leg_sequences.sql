-- Every distinct leg number text with its status and value.
SELECT sequencia_trecho AS raw_text,
       count(*) AS occurrences,
       CASE WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(raw_text, ' *[0-9]+ *') THEN 'malformed'
            WHEN try_cast(raw_text AS INTEGER) IS NULL THEN 'overflow'
            ELSE 'ok' END AS status,
       if(status = 'ok', try_cast(raw_text AS INTEGER), NULL) AS parsed
FROM raw_trecho
GROUP BY sequencia_trecho
