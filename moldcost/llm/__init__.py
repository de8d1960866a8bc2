"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries.py`` holds the jobs
that apply them to whole tables.  Nothing else in the package imports this folder.
"""
