"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, even if it is a duplicate or has a null id. Null ids sort first.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect results. When passed through, they are overwritten by output columns of the same name.
"""
