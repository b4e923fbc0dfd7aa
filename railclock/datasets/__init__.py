"""The clean tables (trips, stops, stations, weather) and the joins between them."""
