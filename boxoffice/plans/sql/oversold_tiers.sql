-- Tiers whose held quantity exceeds their stock or their event's capacity.
WITH held AS (
  SELECT t.ticket_id, t.event_id, t.qty_total,
         CAST(COALESCE((SELECT SUM(l.qty) FROM purchase_lines l WHERE l.ticket_id = t.ticket_id), 0) AS BIGINT) AS held_qty
  FROM ticket_tiers t
), per_event AS (
  SELECT event_id, CAST(SUM(held_qty) AS BIGINT) AS event_held_qty FROM held GROUP BY event_id
)
SELECT h.ticket_id, h.event_id, h.qty_total, h.held_qty, e.capacity, p.event_held_qty
FROM held h
JOIN per_event p ON h.event_id = p.event_id
LEFT JOIN event_listings e ON h.event_id = e.event_id
WHERE h.held_qty > h.qty_total OR p.event_held_qty > e.capacity
