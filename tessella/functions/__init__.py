"""Column expressions: parsing, keyword values, white space, text cleaning."""
