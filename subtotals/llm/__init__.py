"""Preparation of text corpora for language-model training.

Each module holds one operator: filters (toxicity, quality, language, secrets), search
(vectors, near copies, benchmark passages), scoring, source mixing and token files.
``jobs`` applies them to a folder of tables.
"""
