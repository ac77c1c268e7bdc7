"""Synthetic labelled sentences for training the built-in model. All values are randomly generated."""

import json
import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# In a value format, each of these placeholders is replaced by a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "~": string.ascii_lowercase,
    "!": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
GENERIC_CONTEXTS = ("{}", "{},", "{}.", "({})", "see: {}")
_ID_CONTEXTS = (
    "order {}",
    "Invoice no. {}",
    "serial number {}",
    "tracking: {}",
    "Rechnung {}",
    "commande {}",
    "pedido {}",
    "part {}",
    "sku={}",
)
_PHONE_CONTEXTS = (
    "call {}",
    "Tel: {}",
    "phone number {}",
    "Telefon {}",
    "móvil {}",
    "fax {}",
)
_CARD_CONTEXTS = ("card {}", "Visa: {}", "paid with {}", "Kreditkarte {}", "tarjeta {}")
_SECRET_CONTEXTS = (
    "password={}",
    'token = "{}"',
    "api_key: {}",
    "SECRET='{}'",
    "Passwort: {}",
)
_CARD_FORMATS = (
    "4###############",
    "51## #### #### ####",
    "4###.####.####.####",
    "37## ###### #####",
)
_IBAN_FORMATS = (
    "DE## #### #### #### #### ##",
    "GB##!!!!##############",
    "ES######################",
)
_API_KEY_FORMATS = (
    "AKIA" + "!" * 16,
    "ghp_" + "*" * 36,
    "sk-" + "*" * 32,
    "AIza" + "*" * 35,
)
_DIGEST_FORMATS = ("%" * 18, "%" * 32, "%" * 40, "%" * 64)
_NUMBER_FORMATS = (
    "^ ### ###",
    "^#.###.###",
    "^.######",
    "^######",
    "^########",
    "1#########",
)
_UUID_FORMAT = "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"

# Each spec is (PII kind or None for negative examples, value formats, context templates).
EXAMPLE_SPECS = (
    (
        "email",
        ("~~~~~ [at] ~~~~~~ [dot] com", "~~~.~~~~(at)~~~~~.org", "~~~~## @ ~~~~~.net"),
        (*GENERIC_CONTEXTS, "email {}", "contact: {}"),
    ),
    (
        "ip",
        (
            "2001:db8:%%%%:%%%:%%%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%%:%",
        ),
        (*GENERIC_CONTEXTS, "client {}", "IP address {}"),
    ),
    ("card", _CARD_FORMATS, (*GENERIC_CONTEXTS, *_CARD_CONTEXTS)),
    (
        "phone",
        (
            "(^##) 555-####",
            "^##-555-####",
            "^##.555.####",
            "+1 (^##) 555-####",
            "+1 ^## 555 ####",
        ),
        (*GENERIC_CONTEXTS, *_PHONE_CONTEXTS),
    ),
    (
        "phone",
        (
            "0^ ## ## ## ##",
            "0^# #### ####",
            "(0^##) ######",
            "+4# ###/#######",
            "0^##/#######",
        ),
        (*GENERIC_CONTEXTS, *_PHONE_CONTEXTS),
    ),
    (
        "phone",
        ("^#########", "555-####", "^## ### ###", "^## ## ## ##"),
        _PHONE_CONTEXTS,
    ),
    ("national_id", ("^##-##-####",), (*GENERIC_CONTEXTS, "SSN {}")),
    (
        "national_id",
        ("^########", "^## ## ####"),
        ("SSN: {}", "social security number {}"),
    ),
    ("iban", _IBAN_FORMATS, (*GENERIC_CONTEXTS, "IBAN {}", "Konto: {}")),
    ("secret", _API_KEY_FORMATS, (*GENERIC_CONTEXTS, *_SECRET_CONTEXTS)),
    (
        "secret",
        (*_DIGEST_FORMATS, "*" * 10, "*" * 24, "~~~~~~##", "!~~~~~###$"),
        _SECRET_CONTEXTS,
    ),
    ("secret", ("*" * 24, "*" * 40, "%" * 40), ("Bearer {}", "the secret is {}")),
    (
        None,
        ("20##-0^-1#", "1#.0^.19##", "0^/2#/20##", "19##-20##", "20##-0^-1# 1#:3#"),
        GENERIC_CONTEXTS,
    ),
    (None, _NUMBER_FORMATS, GENERIC_CONTEXTS),
    (
        None,
        ("^## ### ###", "^#########", "^###.####"),
        ("{} people", "{} bytes", "total {}"),
    ),
    (
        None,
        ("## ## ## ## ##", "# # # # # # # #", "1#.#.####.###", "19## 19## 20##"),
        GENERIC_CONTEXTS,
    ),
    (
        None,
        ("^##-###-####", "^##-##-####", "0#########", "^########", "!" * 22),
        _ID_CONTEXTS,
    ),
    (None, ("978-#-###-#####-#", "978##########"), (*GENERIC_CONTEXTS, "ISBN {}")),
    (
        None,
        (*_CARD_FORMATS, *_IBAN_FORMATS, "1############", "9" + "#" * 17),
        (*GENERIC_CONTEXTS, *_ID_CONTEXTS),
    ),
    (None, ("1#:3#:4#", "^:0#:1#", "1#:2#:3#:###"), (*GENERIC_CONTEXTS, "from {}")),
    (None, ("^ @ ^.##", "~~~~~ @ ^#.##"), GENERIC_CONTEXTS),
    (
        None,
        (*_DIGEST_FORMATS, _UUID_FORMAT),
        (*GENERIC_CONTEXTS, "commit {}", "md5={}"),
    ),
    (
        None,
        ("/~~~/~~~~~/20##/~~~~~~~~", "~~~~-~~~~~~-~~~~~-20##", "!" * 24),
        GENERIC_CONTEXTS,
    ),
    (
        None,
        ("~~~~~~~", "!~~~~~~~~", "~~~~~##", "#.##.##"),
        ("name={}", "Note: {}", 'mode = "{}"'),
    ),
    (
        None,
        ("~~~~~~~", "~~~~~~~~~.", "~~~~_~~~~~"),
        ("the key: {}", "password: {}", "token = {}"),
    ),
)


def build_labelled_table(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Return ``generate_labelled_texts`` as ``text, spans`` rows, using a literal to avoid Python tasks."""
    rows = [
        {
            "text": text,
            "spans": [dict(zip(("kind", "start", "end"), span)) for span in spans],
        }
        for text, spans in generate_labelled_texts(count, seed)
    ]
    span_type = "struct<kind: string, start: int, end: int>"
    schema = f"array<struct<text: string, spans: array<{span_type}>>>"
    json_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([json.dumps(rows)]))
    )
    return json_df.select(F.inline(F.from_json("col", schema)))


def generate_labelled_texts(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield texts of random words around one value, each with its ``(kind, start, end)`` spans."""
    rng = random.Random(seed)

    def fill_placeholders(value_format: str) -> str:
        return "".join(rng.choice(ALPHABETS.get(char, char)) for char in value_format)

    def random_words() -> str:
        return " ".join(
            fill_placeholders("~" * rng.randint(2, 9)) for _ in range(rng.randint(0, 6))
        )

    for _ in range(count):
        kind, formats, contexts = rng.choice(EXAMPLE_SPECS)
        value = _with_check_digits(kind, fill_placeholders(rng.choice(formats)))
        prefix, suffix = (
            f"{random_words()} {rng.choice(contexts)} {random_words()}".split("{}")
        )
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield prefix + value + suffix, spans


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        weighted = (
            sum(divmod(digit * (2 - position % 2), 10))
            for position, digit in enumerate(digits)
        )
        return f"{value[:-1]}{-sum(weighted) % 10}"
    if kind == "iban":
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
        return f"{value[:2]}{98 - remainder:02}{value[4:]}"
    return value
