"""Handwritten digit analysis: k-NN and random forest classification, PCA and clustering."""
