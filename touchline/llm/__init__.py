"""Preparing text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to whole tables.
"""
