-- Rows read, distinct requests and replays of each request feed.
SELECT 'registration_requests' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT request_id) AS requests,
       COUNT(*) - COUNT(DISTINCT request_id) AS replays
FROM registration_requests
UNION ALL
SELECT 'event_submissions', COUNT(*), COUNT(DISTINCT request_id), COUNT(*) - COUNT(DISTINCT request_id)
FROM event_submissions
UNION ALL
SELECT 'order_actions', COUNT(*), COUNT(DISTINCT request_id), COUNT(*) - COUNT(DISTINCT request_id)
FROM order_actions
