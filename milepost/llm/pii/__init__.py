"""PII detection and redaction using only DataFrame expressions.

Fixed rules detect well-formed email addresses, IP addresses, card numbers and phone numbers.
High-recall patterns generate additional, overlapping candidate spans, which gradient-boosted trees
score on format and context features. The trees are compiled to SQL, so each document is processed
in the task that reads it.
"""

from milepost.llm.pii.detection import find, listed, redact
from milepost.llm.pii.model import SpanModel, built_in_model, train

__all__ = ["SpanModel", "built_in_model", "find", "listed", "redact", "train"]
