"""Statistical and predictive models built on the listing history. All models are deterministic."""
