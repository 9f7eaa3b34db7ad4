"""Prepare text corpora for language-model training: filtering, deduplication, scoring, search and packing.

The rest of the library does not depend on this subpackage.
"""
