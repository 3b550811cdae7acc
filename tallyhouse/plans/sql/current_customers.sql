SELECT * FROM current_history
