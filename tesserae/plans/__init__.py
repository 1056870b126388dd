"""Jobs: reports, integrity checks, cleansing, statistics and price history."""
