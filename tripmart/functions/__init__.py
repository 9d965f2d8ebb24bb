"""Column functions: text cleaning and keys, zone-free calendar and durations, arithmetic."""
