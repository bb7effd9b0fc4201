SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)) AS eligible_principal
FROM eligibility e
WHERE eligible_principal > 0
  AND NOT EXISTS (SELECT 1 FROM rates r WHERE r."date" = e.interest_date AND r.rate IS NOT NULL)
