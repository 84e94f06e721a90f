"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to
the exported tables with production parameters.
"""
