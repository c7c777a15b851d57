"""Column expressions: token patterns, Java-style trimming, seeded digests, text formats."""
