SELECT DISTINCT rep_name
FROM staff_contracts JOIN employees USING (employee_id) JOIN reps USING (rep_id)
WHERE state = 'open' AND company_id IN (1, 5, 7) AND rep_name IS NOT NULL
