"""Prepare text corpora for language-model training: filtering, scoring, mixing and encoding.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``; some also read
``lang`` or ``source``. Any value may be null, and duplicate rows and ids are allowed. Texts are
never truncated. Other columns, regardless of name, are ignored, or passed through by operators
that return documents; an operator overwrites only its documented output columns.
"""

from milepost.session import register_pickle_by_value

register_pickle_by_value(__name__)
