"""Column expressions: parsing raw text, cleaning text and calendar attributes."""
