"""Similarity joins over sparse vectors: cosine, Jaccard and Euclidean."""
