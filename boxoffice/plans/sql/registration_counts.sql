-- Lines and quantity per buyer and event, over lines with a known tier and order.
SELECT o.buyer_user_id, t.event_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(l.qty) AS BIGINT) AS qty
FROM purchase_lines l
JOIN ticket_tiers t ON l.ticket_id = t.ticket_id
JOIN purchases o ON l.order_id = o.order_id
WHERE o.buyer_user_id IS NOT NULL
GROUP BY o.buyer_user_id, t.event_id
