"""Column expressions shared by the jobs (time zones, JSON validity, numbers)."""
