-- Row counts of the nine snapshot tables.
SELECT 'organizations' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM organizations
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'org_members', COUNT(*) FROM org_members
UNION ALL SELECT 'event_listings', COUNT(*) FROM event_listings
UNION ALL SELECT 'ticket_tiers', COUNT(*) FROM ticket_tiers
UNION ALL SELECT 'purchases', COUNT(*) FROM purchases
UNION ALL SELECT 'purchase_lines', COUNT(*) FROM purchase_lines
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'fee_ledger', COUNT(*) FROM fee_ledger
