-- Tiers with sold lines, and the events and organizations above them.
WITH tiers AS (
  SELECT ticket_id, event_id FROM ticket_tiers WHERE ticket_id IN (SELECT ticket_id FROM purchase_lines)
), events AS (
  SELECT event_id, org_id FROM event_listings WHERE event_id IN (SELECT event_id FROM tiers)
)
SELECT DISTINCT 'ticket_tiers' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key FROM tiers
UNION SELECT 'event_listings', CAST(event_id AS VARCHAR) FROM events
UNION SELECT 'organizations', CAST(org_id AS VARCHAR) FROM organizations WHERE org_id IN (SELECT org_id FROM events)
