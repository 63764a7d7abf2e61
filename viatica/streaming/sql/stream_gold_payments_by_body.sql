-- Once the stream is worked off, the totals are those of the gold table.
SELECT * FROM gold_payments_by_body
