-- Each raw column against its declared length.
SELECT table_name, column_name, declared_length,
       max(length(text))::INTEGER AS longest,
       count(*) FILTER (length(text) > declared_length) AS too_long,
       count(*) FILTER (length(trim(text, ' ')) > declared_length) AS too_long_trimmed
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, declared_length
