"""Column expressions for exact monetary arithmetic, text cleaning, dates, hashing and statistical moments."""
