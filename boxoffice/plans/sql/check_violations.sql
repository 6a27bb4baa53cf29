-- Rows breaking a declared CHECK rule; rules on null inputs are not broken.
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'ends_after_start' AS rule FROM event_listings WHERE ends_at <= starts_at
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'non_negative:capacity' AS rule FROM event_listings WHERE capacity < 0
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'non_negative:price_cents' AS rule FROM ticket_tiers WHERE price_cents < 0
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'non_negative:qty_total' AS rule FROM ticket_tiers WHERE qty_total < 0
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'qty_positive' AS rule FROM purchase_lines WHERE qty <= 0
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'non_negative:unit_price_cents' AS rule FROM purchase_lines WHERE unit_price_cents < 0
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'non_negative:amount_cents' AS rule FROM payments WHERE amount_cents < 0
