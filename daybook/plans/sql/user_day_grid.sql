SELECT u.user_id, c.day AS "date" FROM users u CROSS JOIN cal c
