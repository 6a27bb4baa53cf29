-- Orders whose fee ledger rows are missing, repeated or not 7% (double, truncated) of the lines.
WITH ids AS (
  SELECT order_id FROM purchases UNION SELECT order_id FROM fee_ledger
), totals AS (
  SELECT order_id, CAST(SUM(qty * unit_price_cents) AS BIGINT) AS line_total_cents
  FROM purchase_lines GROUP BY order_id
), ledger AS (
  SELECT order_id, COUNT(*) AS ledger_rows, CAST(SUM(platform_fee_cents) AS BIGINT) AS ledger_fee_cents
  FROM fee_ledger GROUP BY order_id
), joined AS (
  SELECT i.order_id,
         i.order_id IN (SELECT order_id FROM purchases) AS in_purchases,
         t.line_total_cents,
         CAST(trunc(CAST(t.line_total_cents AS DOUBLE) * 0.07) AS BIGINT) AS expected_fee_cents,
         CAST(COALESCE(g.ledger_rows, 0) AS BIGINT) AS ledger_rows,
         g.ledger_fee_cents
  FROM ids i
  LEFT JOIN totals t ON i.order_id = t.order_id
  LEFT JOIN ledger g ON i.order_id = g.order_id
)
SELECT * FROM joined
WHERE ledger_rows <> 1 OR ledger_fee_cents IS DISTINCT FROM expected_fee_cents
