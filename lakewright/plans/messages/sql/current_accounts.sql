-- uses: account_history
SELECT * EXCLUDE (eff_to, crnt_flag) FROM account_history WHERE crnt_flag
