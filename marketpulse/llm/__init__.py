"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface, and the query that
runs it over the corpus tables.
"""
