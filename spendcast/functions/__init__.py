"""Column expressions: seasons, exact ratios, flags, seeded draws and date keys."""
