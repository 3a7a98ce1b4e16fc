"""Column expressions: tokenizer, behavior message parsing and scoring, window labels."""
