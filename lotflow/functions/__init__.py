"""Column functions shared by the jobs: time parsing, cleaning and formulas."""
