"""Regex patterns, context cues and validators for PII detection.

Quantifiers are possessive and matches begin only at the start of a character run. This does not change the results,
but keeps matching time linear and the regex engine's stack depth constant on inputs such as a million digits.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Cheap checks that a text must pass before the full pattern is evaluated.
PREFILTER_PATTERNS = {
    "digit": "[0-9]",
    "at_sign": "@",
    "spelled_at": r"[\[({ ](?:at|AT)[\])} ] ?[\w-]++(?:\.\w| ?[\[({]?(?:dot|DOT)\b)",
}


class Pattern(NamedTuple):
    """A regex for one ``kind`` of PII. It can only match text that passes the prefilter named by ``sign``."""

    kind: str
    sign: str
    regex: str


# Matches are treated as PII if they pass ``is_valid``.
STRICT_PATTERNS = (
    Pattern(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Pattern("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    Pattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Matches are only candidates and must be scored by the model.
LOOSE_PATTERNS = (
    Pattern(
        "email", "at_sign", r"(?U)(?<![\w.%+-])[\w.%+-]++ ?@ ?[\w-]++(?:\.[\w-]++)*+"
    ),
    Pattern(
        "email",
        "spelled_at",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[({]at[\])}] ?| at )[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]++)++",
    ),
    Pattern("ip", "digit", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    Pattern(
        "ip", "digit", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    Pattern(
        "card",
        "digit",
        r"(?<!\d)\d{4}(?:\d{9,15}+|(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    Pattern(
        "phone",
        "digit",
        r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    ),
    Pattern("phone", "digit", r"(?<!\d)[+(]?\d(?:\)?[ ./-]?\d){6,14}(?!\d)"),
    Pattern("ssn", "digit", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    Pattern(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
)

# Context words, in four languages, that precede each kind of PII or a non-PII number.
CUES = {
    "email": ("email", "e-mail", "mail", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "adresse", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "whatsapp",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta", "transfer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "part",
    "model",
    "ticket",
    "reference",
    "build",
    "total",
    "sku",
    "bestellung",
    "commande",
    "pedido",
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum of a payment card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                when(
                    index % 2 == 1, translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check the mod-97 checksum of an IBAN, mapping letters to the values 10 to 35."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(....)(.*)", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def is_valid(kind: Column, value: Column) -> Column:
    """Return whether a matched ``value`` passes validation for its ``kind``."""
    digits = extract_digits(value)
    return (
        when(kind == "ip", ~value.rlike(r"[1-9]\d{3}|[3-9]\d\d|2[6-9]\d|25[6-9]"))
        .when(kind == "card", length(digits).between(13, 19) & passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == "ssn", digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)"))
        .when(kind == "iban", passes_mod_97(value))
        .otherwise(True)
    )
