"""Writers that publish output atomically and never overwrite existing data."""
