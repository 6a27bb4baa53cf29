-- Owner of each order: the organization of the event of its lowest reachable line.
WITH reach AS (
  SELECT l.order_id, l.order_item_id, e.org_id
  FROM purchase_lines l
  JOIN purchases o ON l.order_id = o.order_id
  JOIN ticket_tiers t ON l.ticket_id = t.ticket_id
  JOIN event_listings e ON t.event_id = e.event_id
)
SELECT order_id, MIN(order_item_id) AS first_item_id, arg_min(org_id, order_item_id) AS owner_org_id
FROM reach
GROUP BY order_id
