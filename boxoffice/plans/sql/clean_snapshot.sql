-- Quarantined rows of every table with all rules they break, sorted.
SELECT 'organizations' AS table_name, row_key, reasons FROM (
  SELECT CAST(org_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN org_id IS NULL THEN 'not_null:org_id' END,
    CASE WHEN (org_id < 0 OR org_id > 4294967295) THEN 'out_of_range:org_id' END,
    CASE WHEN length(org_name) > 120 THEN 'too_long:org_name' END,
    CASE WHEN org_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY org_id) > 1 THEN 'unique:org_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM organizations
) WHERE len(reasons) > 0
UNION ALL
SELECT 'accounts' AS table_name, row_key, reasons FROM (
  SELECT CAST(user_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
    CASE WHEN (user_id < 0 OR user_id > 4294967295) THEN 'out_of_range:user_id' END,
    CASE WHEN length(full_name) > 120 THEN 'too_long:full_name' END,
    CASE WHEN length(email) > 160 THEN 'too_long:email' END,
    CASE WHEN length(student_id) > 20 THEN 'too_long:student_id' END,
    CASE WHEN length(password_hash) > 255 THEN 'too_long:password_hash' END,
    CASE WHEN user_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY user_id) > 1 THEN 'unique:user_id' END,
    CASE WHEN email IS NOT NULL AND COUNT(*) OVER (PARTITION BY lower(strip_accents(email))) > 1 THEN 'unique:email' END,
    CASE WHEN student_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY lower(strip_accents(student_id))) > 1 THEN 'unique:student_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM accounts
) WHERE len(reasons) > 0
UNION ALL
SELECT 'org_members' AS table_name, row_key, reasons FROM (
  SELECT CAST(org_id AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN org_id IS NULL THEN 'not_null:org_id' END,
    CASE WHEN (org_id < 0 OR org_id > 4294967295) THEN 'out_of_range:org_id' END,
    CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
    CASE WHEN (user_id < 0 OR user_id > 4294967295) THEN 'out_of_range:user_id' END,
    CASE WHEN role IS NULL THEN 'not_null:role' END,
    CASE WHEN length(role) > 50 THEN 'too_long:role' END,
    CASE WHEN org_id IS NOT NULL AND user_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY org_id, user_id) > 1 THEN 'unique:org_id,user_id' END,
    CASE WHEN org_id IS NOT NULL AND org_id NOT IN (SELECT org_id FROM organizations WHERE org_id IS NOT NULL) THEN 'orphan:org_id' END,
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) THEN 'orphan:user_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM org_members
) WHERE len(reasons) > 0
UNION ALL
SELECT 'event_listings' AS table_name, row_key, reasons FROM (
  SELECT CAST(event_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN event_id IS NULL THEN 'not_null:event_id' END,
    CASE WHEN (event_id < 0 OR event_id > 4294967295) THEN 'out_of_range:event_id' END,
    CASE WHEN org_id IS NULL THEN 'not_null:org_id' END,
    CASE WHEN (org_id < 0 OR org_id > 4294967295) THEN 'out_of_range:org_id' END,
    CASE WHEN title IS NULL THEN 'not_null:title' END,
    CASE WHEN length(title) > 200 THEN 'too_long:title' END,
    CASE WHEN octet_length(encode(description)) > 65535 THEN 'too_long:description' END,
    CASE WHEN length(venue) > 200 THEN 'too_long:venue' END,
    CASE WHEN starts_at IS NULL THEN 'not_null:starts_at' END,
    CASE WHEN ends_at IS NULL THEN 'not_null:ends_at' END,
    CASE WHEN capacity IS NULL THEN 'not_null:capacity' END,
    CASE WHEN (capacity < 0 OR capacity > 4294967295) THEN 'out_of_range:capacity' END,
    CASE WHEN is_published IS NULL THEN 'not_null:is_published' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN ends_at <= starts_at THEN 'ends_after_start' END,
    CASE WHEN capacity < 0 THEN 'non_negative:capacity' END,
    CASE WHEN event_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY event_id) > 1 THEN 'unique:event_id' END,
    CASE WHEN org_id IS NOT NULL AND org_id NOT IN (SELECT org_id FROM organizations WHERE org_id IS NOT NULL) THEN 'orphan:org_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM event_listings
) WHERE len(reasons) > 0
UNION ALL
SELECT 'ticket_tiers' AS table_name, row_key, reasons FROM (
  SELECT CAST(ticket_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN ticket_id IS NULL THEN 'not_null:ticket_id' END,
    CASE WHEN (ticket_id < 0 OR ticket_id > 4294967295) THEN 'out_of_range:ticket_id' END,
    CASE WHEN event_id IS NULL THEN 'not_null:event_id' END,
    CASE WHEN (event_id < 0 OR event_id > 4294967295) THEN 'out_of_range:event_id' END,
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN length(name) > 120 THEN 'too_long:name' END,
    CASE WHEN price_cents IS NULL THEN 'not_null:price_cents' END,
    CASE WHEN (price_cents < 0 OR price_cents > 4294967295) THEN 'out_of_range:price_cents' END,
    CASE WHEN qty_total IS NULL THEN 'not_null:qty_total' END,
    CASE WHEN (qty_total < 0 OR qty_total > 4294967295) THEN 'out_of_range:qty_total' END,
    CASE WHEN price_cents < 0 THEN 'non_negative:price_cents' END,
    CASE WHEN qty_total < 0 THEN 'non_negative:qty_total' END,
    CASE WHEN ticket_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY ticket_id) > 1 THEN 'unique:ticket_id' END,
    CASE WHEN event_id IS NOT NULL AND name IS NOT NULL AND COUNT(*) OVER (PARTITION BY event_id, lower(strip_accents(name))) > 1 THEN 'unique:event_id,name' END,
    CASE WHEN event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM event_listings WHERE event_id IS NOT NULL) THEN 'orphan:event_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM ticket_tiers
) WHERE len(reasons) > 0
UNION ALL
SELECT 'purchases' AS table_name, row_key, reasons FROM (
  SELECT CAST(order_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN (order_id < 0 OR order_id > 4294967295) THEN 'out_of_range:order_id' END,
    CASE WHEN (buyer_user_id < 0 OR buyer_user_id > 4294967295) THEN 'out_of_range:buyer_user_id' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN length(email) > 254 THEN 'too_long:email' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN order_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY order_id) > 1 THEN 'unique:order_id' END,
    CASE WHEN buyer_user_id IS NOT NULL AND buyer_user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) THEN 'orphan:buyer_user_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM purchases
) WHERE len(reasons) > 0
UNION ALL
SELECT 'purchase_lines' AS table_name, row_key, reasons FROM (
  SELECT CAST(order_item_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN order_item_id IS NULL THEN 'not_null:order_item_id' END,
    CASE WHEN (order_item_id < 0 OR order_item_id > 4294967295) THEN 'out_of_range:order_item_id' END,
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN (order_id < 0 OR order_id > 4294967295) THEN 'out_of_range:order_id' END,
    CASE WHEN ticket_id IS NULL THEN 'not_null:ticket_id' END,
    CASE WHEN (ticket_id < 0 OR ticket_id > 4294967295) THEN 'out_of_range:ticket_id' END,
    CASE WHEN qty IS NULL THEN 'not_null:qty' END,
    CASE WHEN (qty < 0 OR qty > 4294967295) THEN 'out_of_range:qty' END,
    CASE WHEN unit_price_cents IS NULL THEN 'not_null:unit_price_cents' END,
    CASE WHEN (unit_price_cents < 0 OR unit_price_cents > 4294967295) THEN 'out_of_range:unit_price_cents' END,
    CASE WHEN qty <= 0 THEN 'qty_positive' END,
    CASE WHEN unit_price_cents < 0 THEN 'non_negative:unit_price_cents' END,
    CASE WHEN order_item_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY order_item_id) > 1 THEN 'unique:order_item_id' END,
    CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) THEN 'orphan:order_id' END,
    CASE WHEN ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_tiers WHERE ticket_id IS NOT NULL) THEN 'orphan:ticket_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM purchase_lines
) WHERE len(reasons) > 0
UNION ALL
SELECT 'payments' AS table_name, row_key, reasons FROM (
  SELECT CAST(payment_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN payment_id IS NULL THEN 'not_null:payment_id' END,
    CASE WHEN (payment_id < 0 OR payment_id > 4294967295) THEN 'out_of_range:payment_id' END,
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN (order_id < 0 OR order_id > 4294967295) THEN 'out_of_range:order_id' END,
    CASE WHEN provider IS NULL THEN 'not_null:provider' END,
    CASE WHEN length(provider) > 40 THEN 'too_long:provider' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN amount_cents IS NULL THEN 'not_null:amount_cents' END,
    CASE WHEN (amount_cents < 0 OR amount_cents > 4294967295) THEN 'out_of_range:amount_cents' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN status NOT IN ('PENDING', 'SUCCEEDED', 'FAILED', 'REFUNDED') THEN 'bad_status' END,
    CASE WHEN amount_cents < 0 THEN 'non_negative:amount_cents' END,
    CASE WHEN payment_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY payment_id) > 1 THEN 'unique:payment_id' END,
    CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) THEN 'orphan:order_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM payments
) WHERE len(reasons) > 0
UNION ALL
SELECT 'fee_ledger' AS table_name, row_key, reasons FROM (
  SELECT CAST(revenue_id AS VARCHAR) AS row_key,
  list_sort(list_distinct(list_filter([
    CASE WHEN revenue_id IS NULL THEN 'not_null:revenue_id' END,
    CASE WHEN (revenue_id < 0 OR revenue_id > 4294967295) THEN 'out_of_range:revenue_id' END,
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN (order_id < 0 OR order_id > 4294967295) THEN 'out_of_range:order_id' END,
    CASE WHEN platform_fee_cents IS NULL THEN 'not_null:platform_fee_cents' END,
    CASE WHEN (platform_fee_cents < 0 OR platform_fee_cents > 4294967295) THEN 'out_of_range:platform_fee_cents' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN revenue_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY revenue_id) > 1 THEN 'unique:revenue_id' END,
    CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) THEN 'orphan:order_id' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM fee_ledger
) WHERE len(reasons) > 0
