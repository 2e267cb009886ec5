"""Inputs: the category catalog, the per-category review tables and the review feed."""

from reviewlens.sources.catalog import catalog_entries, read_catalog
from reviewlens.sources.reviews import load_category_reviews, read_reviews_json

__all__ = [
    "catalog_entries",
    "load_category_reviews",
    "read_catalog",
    "read_reviews_json",
]
