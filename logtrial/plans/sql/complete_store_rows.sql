-- Stored rows with both word and count present.
SELECT word, count FROM ip_hit_store WHERE word IS NOT NULL AND count IS NOT NULL
