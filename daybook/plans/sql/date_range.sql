SELECT first_day, last_day FROM bounds
