-- Distinct registration requests and cash requests per requested event and hour.
SELECT event_id, date_trunc('hour', requested_at) AS hour,
       COUNT(DISTINCT request_id) AS requests,
       COUNT(DISTINCT CASE WHEN payment_method = 'cash' THEN request_id END) AS cash_requests
FROM registration_requests
GROUP BY event_id, date_trunc('hour', requested_at)
