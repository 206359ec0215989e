"""Models that flag transactions. Fitting returns an immutable model; scoring is a lazy transform."""
