"""Column helpers: text to numbers and days, time buckets, cost formulas."""
