SELECT g.user_id, g.day AS "date", CAST(c.closing AS DECIMAL(18, 4)) AS balance
FROM (SELECT u.user_id, c.day FROM users u CROSS JOIN cal c) g
LEFT JOIN (
    SELECT user_id, d, sum(net) OVER (PARTITION BY user_id ORDER BY d) AS closing FROM daily
) c ON c.user_id = g.user_id AND c.d = g.day
