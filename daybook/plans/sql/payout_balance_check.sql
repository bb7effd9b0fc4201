SELECT p.payout_id, p.user_id, p."timestamp", p.amount,
    CAST(coalesce(b.bal, 0) AS DECIMAL(18, 4)) AS balance_at_payout, coalesce(b.rows, 0) AS ledger_rows,
    coalesce(b.bal, 0) <= 100 AS below_threshold
FROM posted_payouts p
LEFT JOIN LATERAL (
    SELECT sum(s.change) AS bal, count(*) AS rows FROM signed s
    WHERE s.user_id = p.user_id AND s."timestamp" <= p."timestamp"
) b ON true
