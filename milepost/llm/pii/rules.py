"""Rule-based PII detection. Matching spans are treated as PII regardless of context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.arrays import total
from milepost.llm.pii.matches import find_matches

# Regex for each PII kind. Possessive quantifiers and lookbehinds do not change what matches; they
# prevent quadratic backtracking and regex stack overflows on long runs of characters.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_rule_spans(text: Column) -> Column:
    """Return ``kind, start, end`` for each match that passes validation for its kind.

    IP octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check,
    and phone numbers must have 10 to 15 digits. ``kind`` is the index into ``PATTERNS``.
    """

    def is_valid(match: Column) -> Column:
        kind = F.lit(list(PATTERNS))[match["pattern"]]
        value = match["value"]
        n_digits = F.length(extract_digits(value))
        return (
            F.when(
                kind == "ip",
                value.rlike(rf"^(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$"),
            )
            .when(
                kind == "card",
                n_digits.between(14, 19) & passes_luhn(extract_digits(value)),
            )
            .when(kind == "phone", n_digits.between(10, 15))
            .otherwise(True)
        )

    def to_span(match: Column) -> Column:
        bounds = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(match["pattern"].alias("kind"), *bounds)

    return F.transform(
        F.filter(find_matches(text, list(PATTERNS.values())), is_valid), to_span
    )


def extract_digits(value: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
