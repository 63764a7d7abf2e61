-- The faultless tickets, without their generated key.
SELECT * EXCLUDE (fault) FROM screened_tickets WHERE fault IS NULL
