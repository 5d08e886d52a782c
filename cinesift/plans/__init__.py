"""Composite jobs built from the operators: catalog, dense ratings, responses, frontier, enrichment."""
