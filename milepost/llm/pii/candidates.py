"""High-recall candidate generation and feature extraction for PII spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.pii import rules
from milepost.llm.pii.matches import find_matches

KINDS = (*rules.PATTERNS, "national_id", "iban", "secret")

_AT = r"\x20?[\[(](?i:at)[\])]\x20?"
_DOT = r"(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)"

# (kind, regex) pairs. The patterns favour recall, and their matches may overlap.
CANDIDATE_PATTERNS = (
    ("email", rf"(?<![\w.%+-])[\w.%+-]++(?:{_AT}|\x20@\x20)[\w-]++(?:{_DOT}[\w-]++)++"),
    ("ip", r"\b(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b"),
    ("card", r"\b(?:\d{13,19}|\d{4}([\x20.-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b"),
    (
        "phone",
        r"(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{3}\)\x20?|\b\d{3}[\x20.-])\d{3}[\x20.-]\d{4}\b",
    ),
    ("phone", r"[+(]?\b\d(?:[\x20()./-]{0,2}\d){6,14}\b"),
    ("national_id", r"\b\d{3}([\x20-]?)\d{2}\1\d{4}\b"),
    ("iban", r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?\d{1,3})?\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d|[A-Z]{20})[\w+/-]{20,}+"),
    ("secret", r"(?<=[=:]\x20?[\"']?)[^\s\"'=:,;<>]{6,}+"),
)
# Every candidate pattern and fixed rule requires one of these, so other texts can be skipped.
PREFILTER_PATTERN = r"[0-9@=:(\[]|[A-Z]{20}"

# Format features, matched against the span's text.
FORMAT_PATTERNS = {
    "has_dial_prefix": r"^(?:\+|\(?0)",
    "has_area_code": r"\(\d{2,5}\)",
    "is_north_american": r"^(?:\+1\W?)?\(?[2-9]\d\d\W{1,2}\d{3}\W\d{4}$",
    "has_issuer_prefix": r"^(?:4|5[1-5]|3[47]|6)",
    "is_date": r"^\(?(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4}|[12]\d{3}-[12]\d{3})\b",
    "is_amount": r"^\(?(?:[1-9]\d{0,2}(?:[\x20.]\d{3})++|\d++\.\d++)$",
    "is_hex": r"^[0-9A-Fa-f:-]++$",
    "has_key_prefix": r"^(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|[sr]k[_-])",
    "is_path": r"^/|^[a-z]++[/_-][a-z]++[/_-]",
}
# English, German, French and Spanish keywords that may appear shortly before each kind of span.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|from|adresse",
    "card": "card|visa|mastercard|amex|paid|kreditkarte|karte|carte|tarjeta",
    "phone": "t[eé]l|t[eé]l[eé](?:ph|f)on[eo]?|phone|call|mobile|cell|fax|handy|m[oó]vil",
    "national_id": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|passe|contraseña",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|serial|tracking|ticket|part|sku|version|build|commit|checksum|sha|md5"
    "|uuid|total|price|timestamp|doi|bestellung|rechnung|commande|facture|pedido|factura"
)
UNIT_PATTERN = r"^\x20?(?:[%€$]|(?i:km|kg|ms|bytes|usd|eur|people|units|views)\b)"

FEATURES = (
    *(f"from_generator_{index}" for index in range(len(CANDIDATE_PATTERNS))),
    *FORMAT_PATTERNS,
    "n_chars",
    "n_digits",
    "n_upper",
    "n_lower",
    "n_groups",
    "has_check_digit",
    "follows_cue",
    "follows_harmless_cue",
    "continues_left",
    "continues_right",
    "precedes_unit",
)


def generate_candidates(text: Column) -> Column:
    """Return all candidates as ``kind, start, end, features``; ``kind`` indexes into ``KINDS``."""
    kind_indices = F.lit([KINDS.index(kind) for kind, _ in CANDIDATE_PATTERNS])

    def to_candidate(match: Column) -> Column:
        kind_index = kind_indices[match["pattern"]]
        features = _extract_features(match, F.lit(list(KINDS))[kind_index])
        return F.struct(
            kind_index.alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.array(*(features[name].cast("double") for name in FEATURES)).alias(
                "features"
            ),
        )

    return F.transform(
        find_matches(text, [pattern for _, pattern in CANDIDATE_PATTERNS]), to_candidate
    )


def _extract_features(match: Column, kind: Column) -> dict[str, Column]:
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]
    digits = rules.extract_digits(value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def follows_keyword(keywords: str) -> Column:
        return left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    return {
        **{
            f"from_generator_{n}": match["pattern"] == n
            for n in range(len(CANDIDATE_PATTERNS))
        },
        **{name: value.rlike(pattern) for name, pattern in FORMAT_PATTERNS.items()},
        "n_chars": F.length(value),
        "n_digits": F.length(digits),
        "n_upper": count_matches("[A-Z]"),
        "n_lower": count_matches("[a-z]"),
        "n_groups": count_matches("[A-Za-z0-9]+"),
        "has_check_digit": F.when(kind == "card", rules.passes_luhn(digits))
        .when(kind == "iban", _passes_mod_97(value))
        .otherwise(False),
        "follows_cue": F.coalesce(
            *(
                F.when(kind == name, follows_keyword(CONTEXT_KEYWORDS[name]))
                for name in KINDS
            )
        ),
        "follows_harmless_cue": follows_keyword(NON_PII_KEYWORDS),
        "continues_left": left_context.rlike(r"\w[./-]\z"),
        "continues_right": right_context.rlike(r"^[./:-]\w"),
        "precedes_unit": right_context.rlike(UNIT_PATTERN),
    }


def _passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's check digits with the mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )
