-- The lowest-id tier of each event.
SELECT event_id, MIN(ticket_id) AS ticket_id, arg_min(name, ticket_id) AS name,
       arg_min(price_cents, ticket_id) AS price_cents
FROM ticket_tiers
GROUP BY event_id
