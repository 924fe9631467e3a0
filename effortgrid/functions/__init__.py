"""Column expressions shared by every job: rounding, grid cells, dates, gears, names."""
