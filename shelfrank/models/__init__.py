"""The five models that predict relevance grades, and their training sets."""
