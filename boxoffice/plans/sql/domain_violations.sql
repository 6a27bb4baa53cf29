-- Rows breaking NOT NULL, text length, unsigned range or payment status rules.
SELECT 'organizations' AS table_name, CAST(org_id AS VARCHAR) AS row_key, 'not_null:org_id' AS rule FROM organizations WHERE org_id IS NULL
UNION ALL
SELECT 'organizations' AS table_name, CAST(org_id AS VARCHAR) AS row_key, 'out_of_range:org_id' AS rule FROM organizations WHERE (org_id < 0 OR org_id > 4294967295)
UNION ALL
SELECT 'organizations' AS table_name, CAST(org_id AS VARCHAR) AS row_key, 'too_long:org_name' AS rule FROM organizations WHERE length(org_name) > 120
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null:user_id' AS rule FROM accounts WHERE user_id IS NULL
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'out_of_range:user_id' AS rule FROM accounts WHERE (user_id < 0 OR user_id > 4294967295)
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long:full_name' AS rule FROM accounts WHERE length(full_name) > 120
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long:email' AS rule FROM accounts WHERE length(email) > 160
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long:student_id' AS rule FROM accounts WHERE length(student_id) > 20
UNION ALL
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long:password_hash' AS rule FROM accounts WHERE length(password_hash) > 255
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'not_null:org_id' AS rule FROM org_members WHERE org_id IS NULL
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'out_of_range:org_id' AS rule FROM org_members WHERE (org_id < 0 OR org_id > 4294967295)
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'not_null:user_id' AS rule FROM org_members WHERE user_id IS NULL
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'out_of_range:user_id' AS rule FROM org_members WHERE (user_id < 0 OR user_id > 4294967295)
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'not_null:role' AS rule FROM org_members WHERE role IS NULL
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'too_long:role' AS rule FROM org_members WHERE length(role) > 50
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:event_id' AS rule FROM event_listings WHERE event_id IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'out_of_range:event_id' AS rule FROM event_listings WHERE (event_id < 0 OR event_id > 4294967295)
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:org_id' AS rule FROM event_listings WHERE org_id IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'out_of_range:org_id' AS rule FROM event_listings WHERE (org_id < 0 OR org_id > 4294967295)
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:title' AS rule FROM event_listings WHERE title IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'too_long:title' AS rule FROM event_listings WHERE length(title) > 200
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'too_long:description' AS rule FROM event_listings WHERE octet_length(encode(description)) > 65535
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'too_long:venue' AS rule FROM event_listings WHERE length(venue) > 200
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:starts_at' AS rule FROM event_listings WHERE starts_at IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:ends_at' AS rule FROM event_listings WHERE ends_at IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:capacity' AS rule FROM event_listings WHERE capacity IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'out_of_range:capacity' AS rule FROM event_listings WHERE (capacity < 0 OR capacity > 4294967295)
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:is_published' AS rule FROM event_listings WHERE is_published IS NULL
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'not_null:created_at' AS rule FROM event_listings WHERE created_at IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'not_null:ticket_id' AS rule FROM ticket_tiers WHERE ticket_id IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'out_of_range:ticket_id' AS rule FROM ticket_tiers WHERE (ticket_id < 0 OR ticket_id > 4294967295)
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'not_null:event_id' AS rule FROM ticket_tiers WHERE event_id IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'out_of_range:event_id' AS rule FROM ticket_tiers WHERE (event_id < 0 OR event_id > 4294967295)
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'not_null:name' AS rule FROM ticket_tiers WHERE name IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'too_long:name' AS rule FROM ticket_tiers WHERE length(name) > 120
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'not_null:price_cents' AS rule FROM ticket_tiers WHERE price_cents IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'out_of_range:price_cents' AS rule FROM ticket_tiers WHERE (price_cents < 0 OR price_cents > 4294967295)
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'not_null:qty_total' AS rule FROM ticket_tiers WHERE qty_total IS NULL
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'out_of_range:qty_total' AS rule FROM ticket_tiers WHERE (qty_total < 0 OR qty_total > 4294967295)
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'not_null:order_id' AS rule FROM purchases WHERE order_id IS NULL
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'out_of_range:order_id' AS rule FROM purchases WHERE (order_id < 0 OR order_id > 4294967295)
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'out_of_range:buyer_user_id' AS rule FROM purchases WHERE (buyer_user_id < 0 OR buyer_user_id > 4294967295)
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'not_null:email' AS rule FROM purchases WHERE email IS NULL
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'too_long:email' AS rule FROM purchases WHERE length(email) > 254
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'not_null:created_at' AS rule FROM purchases WHERE created_at IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'not_null:order_item_id' AS rule FROM purchase_lines WHERE order_item_id IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'out_of_range:order_item_id' AS rule FROM purchase_lines WHERE (order_item_id < 0 OR order_item_id > 4294967295)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'not_null:order_id' AS rule FROM purchase_lines WHERE order_id IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'out_of_range:order_id' AS rule FROM purchase_lines WHERE (order_id < 0 OR order_id > 4294967295)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'not_null:ticket_id' AS rule FROM purchase_lines WHERE ticket_id IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'out_of_range:ticket_id' AS rule FROM purchase_lines WHERE (ticket_id < 0 OR ticket_id > 4294967295)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'not_null:qty' AS rule FROM purchase_lines WHERE qty IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'out_of_range:qty' AS rule FROM purchase_lines WHERE (qty < 0 OR qty > 4294967295)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'not_null:unit_price_cents' AS rule FROM purchase_lines WHERE unit_price_cents IS NULL
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'out_of_range:unit_price_cents' AS rule FROM purchase_lines WHERE (unit_price_cents < 0 OR unit_price_cents > 4294967295)
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:payment_id' AS rule FROM payments WHERE payment_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'out_of_range:payment_id' AS rule FROM payments WHERE (payment_id < 0 OR payment_id > 4294967295)
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:order_id' AS rule FROM payments WHERE order_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'out_of_range:order_id' AS rule FROM payments WHERE (order_id < 0 OR order_id > 4294967295)
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:provider' AS rule FROM payments WHERE provider IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'too_long:provider' AS rule FROM payments WHERE length(provider) > 40
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:status' AS rule FROM payments WHERE status IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:amount_cents' AS rule FROM payments WHERE amount_cents IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'out_of_range:amount_cents' AS rule FROM payments WHERE (amount_cents < 0 OR amount_cents > 4294967295)
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'not_null:created_at' AS rule FROM payments WHERE created_at IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'bad_status' AS rule FROM payments WHERE status NOT IN ('PENDING', 'SUCCEEDED', 'FAILED', 'REFUNDED')
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'not_null:revenue_id' AS rule FROM fee_ledger WHERE revenue_id IS NULL
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'out_of_range:revenue_id' AS rule FROM fee_ledger WHERE (revenue_id < 0 OR revenue_id > 4294967295)
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'not_null:order_id' AS rule FROM fee_ledger WHERE order_id IS NULL
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'out_of_range:order_id' AS rule FROM fee_ledger WHERE (order_id < 0 OR order_id > 4294967295)
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'not_null:platform_fee_cents' AS rule FROM fee_ledger WHERE platform_fee_cents IS NULL
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'out_of_range:platform_fee_cents' AS rule FROM fee_ledger WHERE (platform_fee_cents < 0 OR platform_fee_cents > 4294967295)
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'not_null:created_at' AS rule FROM fee_ledger WHERE created_at IS NULL
