-- Rows sharing a primary or unique key value with another row (text keys ignore case and accents).
SELECT 'organizations' AS table_name, 'org_id' AS key_name, row_key, group_size FROM (SELECT CAST(org_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY org_id) AS group_size FROM organizations WHERE org_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'accounts' AS table_name, 'user_id' AS key_name, row_key, group_size FROM (SELECT CAST(user_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY user_id) AS group_size FROM accounts WHERE user_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS key_name, row_key, group_size FROM (SELECT CAST(user_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY lower(strip_accents(email))) AS group_size FROM accounts WHERE email IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'accounts' AS table_name, 'student_id' AS key_name, row_key, group_size FROM (SELECT CAST(user_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY lower(strip_accents(student_id))) AS group_size FROM accounts WHERE student_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'org_members' AS table_name, 'org_id,user_id' AS key_name, row_key, group_size FROM (SELECT CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY org_id, user_id) AS group_size FROM org_members WHERE org_id IS NOT NULL AND user_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'event_listings' AS table_name, 'event_id' AS key_name, row_key, group_size FROM (SELECT CAST(event_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY event_id) AS group_size FROM event_listings WHERE event_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'ticket_tiers' AS table_name, 'ticket_id' AS key_name, row_key, group_size FROM (SELECT CAST(ticket_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY ticket_id) AS group_size FROM ticket_tiers WHERE ticket_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'ticket_tiers' AS table_name, 'event_id,name' AS key_name, row_key, group_size FROM (SELECT CAST(ticket_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY event_id, lower(strip_accents(name))) AS group_size FROM ticket_tiers WHERE event_id IS NOT NULL AND name IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'purchases' AS table_name, 'order_id' AS key_name, row_key, group_size FROM (SELECT CAST(order_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY order_id) AS group_size FROM purchases WHERE order_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_item_id' AS key_name, row_key, group_size FROM (SELECT CAST(order_item_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY order_item_id) AS group_size FROM purchase_lines WHERE order_item_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_name, row_key, group_size FROM (SELECT CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY payment_id) AS group_size FROM payments WHERE payment_id IS NOT NULL) WHERE group_size > 1
UNION ALL
SELECT 'fee_ledger' AS table_name, 'revenue_id' AS key_name, row_key, group_size FROM (SELECT CAST(revenue_id AS VARCHAR) AS row_key, COUNT(*) OVER (PARTITION BY revenue_id) AS group_size FROM fee_ledger WHERE revenue_id IS NOT NULL) WHERE group_size > 1
