"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless its docstring
says otherwise:

* null text is treated as an empty string, and text is never truncated;
* empty input produces an empty result with the usual schema;
* other columns never affect a result. An operator that adds columns to its input overwrites those of the same name
  and preserves the rest.

Nothing else in the library imports this package.
"""
