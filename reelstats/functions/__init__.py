"""Column expressions: dates, bins, release years, genres, strict text and JSON parsing."""
