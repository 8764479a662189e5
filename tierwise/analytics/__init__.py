"""Analytics that support scoring: data quality, policy calibration, history, revenue and reps."""
