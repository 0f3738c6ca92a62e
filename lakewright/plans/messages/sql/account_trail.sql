-- uses: account_history
SELECT * FROM account_history
WHERE account_id = (SELECT account_id FROM account_history GROUP BY 1 ORDER BY count(*) DESC, account_id LIMIT 1)
