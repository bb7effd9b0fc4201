SELECT user_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to, status, tier
FROM (
    SELECT *, row_number() OVER w AS place, lag(status) OVER w AS old_status, lag(tier) OVER w AS old_tier
    FROM (
        SELECT * FROM wallet_changes WHERE user_id IS NOT NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
    )
    WINDOW w AS (PARTITION BY user_id ORDER BY changed_at)
)
WHERE place = 1 OR status IS DISTINCT FROM old_status OR tier IS DISTINCT FROM old_tier
