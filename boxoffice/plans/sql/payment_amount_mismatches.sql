-- Payments whose amount differs from their order's line total (no lines counts as different).
WITH totals AS (
  SELECT order_id, CAST(SUM(qty * unit_price_cents) AS BIGINT) AS line_total_cents
  FROM purchase_lines GROUP BY order_id
)
SELECT p.payment_id, p.order_id, p.status, p.amount_cents, t.line_total_cents
FROM payments p
LEFT JOIN totals t ON p.order_id = t.order_id
WHERE t.line_total_cents IS NULL OR p.amount_cents IS DISTINCT FROM t.line_total_cents
