"""Column expressions: delimited fields, numbers, money, day numbers, labels and fingerprints."""
