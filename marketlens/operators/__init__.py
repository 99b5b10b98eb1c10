"""DataFrame -> DataFrame analytics: screens, indicators, ratios, scores."""
