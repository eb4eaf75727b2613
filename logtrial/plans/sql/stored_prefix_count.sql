-- Number of stored addresses (keys) starting with '44.'.
SELECT count(*) AS n FROM ip_hit_store WHERE starts_with(word, '44.')
