"""Analytics on the listing history: supply, rents, time on market, comparisons and report tables."""
