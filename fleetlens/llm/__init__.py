"""Preparation of text corpora for language-model training.

One module per operator; ``queries`` applies each operator to the corpus tables.
"""
