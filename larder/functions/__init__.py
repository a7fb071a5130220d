"""Column expressions: text cleaning, durations, tokens, difficulty, dates."""
