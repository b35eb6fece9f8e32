"""Operators that turn a text corpus into training data for language models.

They take and return DataFrames or columns; ``queries`` applies each to a directory of tables. Nothing
else in the library depends on this package.
"""

from pagefold.session import pickle_module_by_value

pickle_module_by_value(__name__)
