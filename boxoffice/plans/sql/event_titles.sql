-- Published events by title, ignoring case and accents.
SELECT event_id, title
FROM event_listings
WHERE is_published
ORDER BY lower(strip_accents(title)), event_id
