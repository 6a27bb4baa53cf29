-- Rows whose non-null foreign key matches no parent row.
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'org_id' AS fk_column, org_id AS missing_value FROM org_members WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT org_id FROM organizations WHERE org_id IS NOT NULL)
UNION ALL
SELECT 'org_members' AS table_name, CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key, 'user_id' AS fk_column, user_id AS missing_value FROM org_members WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'event_listings' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'org_id' AS fk_column, org_id AS missing_value FROM event_listings WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT org_id FROM organizations WHERE org_id IS NOT NULL)
UNION ALL
SELECT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'event_id' AS fk_column, event_id AS missing_value FROM ticket_tiers WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM event_listings WHERE event_id IS NOT NULL)
UNION ALL
SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'buyer_user_id' AS fk_column, buyer_user_id AS missing_value FROM purchases WHERE buyer_user_id IS NOT NULL AND buyer_user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'order_id' AS fk_column, order_id AS missing_value FROM purchase_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'ticket_id' AS fk_column, ticket_id AS missing_value FROM purchase_lines WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_tiers WHERE ticket_id IS NOT NULL)
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'order_id' AS fk_column, order_id AS missing_value FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'fee_ledger' AS table_name, CAST(revenue_id AS VARCHAR) AS row_key, 'order_id' AS fk_column, order_id AS missing_value FROM fee_ledger WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
