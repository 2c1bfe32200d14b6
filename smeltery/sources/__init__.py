"""Event sources: stored datasets, landing files, synthetic data and historical replay."""
