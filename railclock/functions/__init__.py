"""Column expressions: times, bins, station codes, weather units and labels."""
