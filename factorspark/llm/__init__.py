"""Preparation of training text for language models, as Spark jobs.

Scoring, search, tokenising, chat formatting, deduplication, filtering and
mixing of document collections.  The rest of the library does not depend on
this package.
"""
