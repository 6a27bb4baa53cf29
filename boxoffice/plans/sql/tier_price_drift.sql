-- Lines whose unit price differs from their tier's current price.
SELECT l.order_item_id, l.ticket_id, l.unit_price_cents, t.price_cents,
       l.unit_price_cents - t.price_cents AS diff_cents
FROM purchase_lines l
JOIN ticket_tiers t ON l.ticket_id = t.ticket_id
WHERE l.unit_price_cents <> t.price_cents
