"""Column -> Column helpers: text normalisation, tokenizers, n-grams, hashing."""
