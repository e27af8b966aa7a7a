"""Jobs built from the operators: Silver, Gold, quality, profiling, health, events."""
