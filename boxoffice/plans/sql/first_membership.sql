-- Each member's membership with the lowest org_id.
SELECT user_id, MIN(org_id) AS org_id, arg_min(role, org_id) AS role
FROM org_members
GROUP BY user_id
