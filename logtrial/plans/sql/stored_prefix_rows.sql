-- Stored rows whose address starts with '44.'.
SELECT word, count FROM ip_hit_store WHERE starts_with(word, '44.')
