-- Payments after applying the latest authorized exact 'pay' / 'cancel' action per order.
WITH req AS (
  SELECT DISTINCT request_id, is_admin, org_id, order_id, action FROM order_actions
), owner AS (
  SELECT l.order_id, arg_min(e.org_id, l.order_item_id) AS owner_org_id
  FROM purchase_lines l
  JOIN purchases o ON l.order_id = o.order_id
  JOIN ticket_tiers t ON l.ticket_id = t.ticket_id
  JOIN event_listings e ON t.event_id = e.event_id
  GROUP BY l.order_id
), auth AS (
  SELECT r.*, w.owner_org_id
  FROM req r JOIN owner w ON r.order_id = w.order_id
  WHERE r.action IN ('pay', 'cancel')
    AND (COALESCE(r.is_admin, false) OR (r.org_id <> 0 AND r.org_id = w.owner_org_id))
), decided AS (
  SELECT order_id, arg_max(CASE action WHEN 'pay' THEN 'SUCCEEDED' ELSE 'FAILED' END, request_id) AS new_status
  FROM auth GROUP BY order_id
)
SELECT p.payment_id, p.order_id, p.provider, COALESCE(d.new_status, p.status) AS status, p.amount_cents, p.created_at
FROM payments p LEFT JOIN decided d ON p.order_id = d.order_id
