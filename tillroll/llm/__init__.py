"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame; ``tillroll.llm.queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
