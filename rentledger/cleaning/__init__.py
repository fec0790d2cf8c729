"""Convert scraped text to typed listings: lease quote enrichment, per-layout cleaning rules and validation."""
