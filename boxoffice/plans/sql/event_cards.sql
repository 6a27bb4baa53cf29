-- Labels of every catalog event: price labels, dates and fallback description.
WITH listed AS (
  SELECT e.event_id, e.title, e.description, e.starts_at, MIN(t.price_cents) AS p
  FROM event_listings e
  JOIN organizations g ON e.org_id = g.org_id
  LEFT JOIN ticket_tiers t ON e.event_id = t.event_id
  WHERE e.is_published
  GROUP BY e.event_id, e.title, e.description, e.starts_at
)
SELECT event_id,
       CASE WHEN p = 0 THEN 'Free' WHEN p IS NULL THEN NULL
            ELSE '$' || format('{:,}', p // 100) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0') END AS price_label_featured,
       CASE WHEN p = 0 THEN 'FREE' WHEN p IS NULL THEN NULL
            ELSE '$' || format('{:,}', p // 100) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0') END AS price_label_catalog,
       strftime(starts_at, '%b %d') AS date_short,
       strftime(starts_at, '%b %d at %I:%M %p') AS date_long,
       CASE WHEN description IS NULL OR description = '' THEN 'Join us for ' || title || '!'
            ELSE description END AS description_text
FROM listed
