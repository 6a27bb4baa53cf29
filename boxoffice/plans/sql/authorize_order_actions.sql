-- Authorization of each staff action: admins on any order, others on their org's orders only.
WITH req AS (
  SELECT DISTINCT request_id, is_admin, org_id, order_id, action FROM order_actions
), owner AS (
  SELECT l.order_id, arg_min(e.org_id, l.order_item_id) AS owner_org_id
  FROM purchase_lines l
  JOIN purchases o ON l.order_id = o.order_id
  JOIN ticket_tiers t ON l.ticket_id = t.ticket_id
  JOIN event_listings e ON t.event_id = e.event_id
  GROUP BY l.order_id
)
SELECT r.request_id, r.order_id, w.owner_org_id,
       CASE WHEN r.order_id IS NULL OR r.action IS NULL THEN 'INVALID_FIELD'
            WHEN w.owner_org_id IS NULL THEN 'ORDER_NOT_FOUND'
            WHEN NOT COALESCE(r.is_admin, false) AND (COALESCE(r.org_id, 0) = 0 OR r.org_id <> w.owner_org_id) THEN 'UNAUTHORIZED'
            ELSE 'AUTHORIZED' END AS outcome
FROM req r LEFT JOIN owner w ON r.order_id = w.order_id
