"""Operators that turn crawled text into training data for language models.

Every operator takes and returns DataFrames; ``tripstar.llm.queries`` holds the named queries over a
folder of tables, and ``corpus_pipeline`` chains five of the operators into one corpus build.
"""
