"""Column expressions: text cleaning and tokens, date parsing, class names."""
