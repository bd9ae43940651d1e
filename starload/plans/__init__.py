"""Jobs built from the operators: dimensions, the fact, loads and reports over the stored tables."""
