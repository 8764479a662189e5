"""Column expressions for dates, money, scores and tiers, JSON parsing and display formatting."""
