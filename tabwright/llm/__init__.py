"""Text preparation for language-model training corpora.

Operators take and return DataFrames; :mod:`tabwright.llm.jobs` applies them
to the corpus tables.  Nothing else in the library depends on this package.
"""
