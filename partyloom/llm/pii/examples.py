"""Synthetic training sentences for use when no labeled PII data is available.

Each sentence embeds one random value of a known format between random words. Format placeholders are ``#`` for a
digit, ``%`` for a digit from 1 to 7, ``^`` for a hex digit, ``~`` for a letter, and ``?`` for valid check digits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    regexp_substr,
    repeat,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from partyloom.llm.pii.patterns import CUES, NON_PII_CUES, is_valid
from partyloom.operators.once import with_columns_computed_once

# Formats that are PII in any context, unless preceded by a non-PII cue.
_DISTINCTIVE_FORMATS = {
    "email": (
        "~~~~.~~~@~~~~~.com",
        "~~~##@~~~#.~~~~~~~.org",
        "~~é~~@~~~~.fr",
        "ü~~~~~~~.##@~~~~#.~~~~~~~.de",
        "~~~~~ @ ~~~~~~.net",
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~~(at)~~~~.de",
        "~~~~~ at ~~~~~~~ dot org",
        "~~~~#[at]~~~~[dot]~~[dot]uk",
        "~~~~.~~~ AT ~~~~ DOT com",
        "~~~~~.## at ~~~~# dot ~~~~~~~ dot com",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#.1##.2%.%#",
        "1##[.]%#[.]#[.]%#",
        "2001:^^^:^^^^::^^^^",
        "fe80::^^^:^^^^:^^^^:^^^",
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "%##############?",
        "%### #### #### ###?",
        "%###-####-####-###?",
        "%###.####.####.###?",
        "37## ###### ####?",
    ),
    "phone": (
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "1-%##-%##-####",
        "+1 %## %## ####",
        "+%# %# #### ####",
        "+%# % ## ## ## ##",
        "+%##########",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "(0%#) ########",
        "0%##/#######",
        "00%# %## ### ###",
        "0%### ######",
    ),
    "ssn": ("%#%-#%-###%",),
    "iban": (
        "DE?##################",
        "DE? #### #### #### #### ##",
        "GB? BANK #### #### #### ##",
        "ES?####################",
    ),
}
# Formats that are PII only when preceded by a cue for their kind.
_AMBIGUOUS_FORMATS = {
    "email": ("~~~~~ at ~~~~~~.com",),
    "card": ("%###############", "%### #### #### ####"),
    "phone": ("%#########", "%##-####", "%## ### ###", "%## %## ####", "%#######"),
    "ssn": ("%#%#%###%", "%#% #% ###%"),
}
# Formats that are never PII.
_HARD_NEGATIVE_FORMATS = (
    "20%#-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20%#-0%-1# 1#:%#",
    "19##-20##",
    "1#:3#:4#",
    "^^:^^:^^:^^:^^:^^",
    "978-#-##-######-#",
    "978##########",
    "% ### ###",
    "%#.###.###",
    "%.###.###.###",
    "$%######.##",
    "%.########",
    "%#.######",
    "16###########",
    "%##############",
    "%#################",
    "%.#.##.#.#",
    "%####-####",
    "%# %# %# %# %#",
    "19## 19## 20## 20##",
    "^^^~#########~^^^^^^",
    "^~##########~^^^",
    "#######~^^^^^^^^",
    "^^^^^^~0#########",
    "~~~~@%.#.#",
    "~~~~~ @ ~~~~",
    "%# @ %.##",
    "~~~~@~~~~~~",
    "AB## #### ####",
    "XY################",
    "~~~::^^^^",
    "~~-%##-%##-####",
    "%##-%##-####-##",
    "^~###############~^",
    "0########~^^^^",
)
_ALPHABETS = {
    "#": "0123456789",
    "%": "1234567",
    "^": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}
_PREFIXES = (
    "",
    "~~~~ ~~ ",
    "~~~~~~, ",
    "~~~ ~~~~~. ",
    "~~~~\n",
    "~~~~ | ",
    "~~~~: ",
    '~~~~ = "',
    "~~~!! ",
)
_CUE_SEPARATORS = (" ", ": ", " no. ", " number is ", " ~~ ~~ ", ". ", " = ")
_SUFFIXES = (
    "",
    " ~~~~ ~~~",
    ". ~~~~",
    ", ~~~~~",
    "\n~~~",
    " | ~~~",
    "!! ~~",
    '" ~~~',
    "*** ~~",
    " 1##.%#.%#.1## ~~",
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Deterministically generate ``num_rows`` rows, each with a ``text`` and its labeled PII ``spans``."""
    fields = split(
        _random_choice(["\t".join(template) for template in _sentence_templates()], 0),
        "\t",
    )
    sampled_df = with_columns_computed_once(
        spark.range(num_rows),
        {"kind": fields[0], "cues": fields[1], "format": _fill_template(fields[2], 1)},
    )
    cues = split("cues", ",")
    cue = when(
        col("cues") != "",
        concat(
            cues[_random_int(size(cues), 2)],
            _fill_template(_random_choice(_CUE_SEPARATORS, 3), 4),
        ),
    )
    parts = {
        "before": concat_ws("", _fill_template(_random_choice(_PREFIXES, 5), 6), cue),
        "value": _with_check_digits(col("kind"), col("format")),
        "after": _fill_template(_random_choice(_SUFFIXES, 7), 8),
    }
    # One suffix contains an IP address so that the model also sees adjacent numbers in training.
    suffix_ip = regexp_substr("after", lit(r"[\d.]{7,}"))
    spans = array(
        _span(col("kind"), length("before"), col("value")),
        _span(lit("ip"), length("before") + length("value") + 1, suffix_ip),
    )
    return with_columns_computed_once(sampled_df, parts).select(
        concat(*parts).alias("text"), array_compact(spans).alias("spans")
    )


def _span(kind: Column, start: Column, value: Column) -> Column:
    span = struct(
        kind.alias("kind"), start.alias("start"), (start + length(value)).alias("end")
    )
    return when((kind != "") & value.isNotNull(), span)


def _with_check_digits(kind: Column, value: Column) -> Column:
    def fill_check_digits(digits: Column) -> Column:
        return replace(
            value,
            lit("?"),
            lpad(digits.cast("string"), when(kind == "iban", 2).otherwise(1), "0"),
        )

    candidates = transform(
        sequence(lit(0), when(kind == "iban", 96).otherwise(9)), fill_check_digits
    )
    return when(
        value.contains("?"),
        F.filter(candidates, lambda candidate: is_valid(kind, candidate))[0],
    ).otherwise(value)


def _sentence_templates() -> list[tuple[str, str, str]]:
    """Return a (kind, possible cues, format) tuple for each sentence template. The kind is empty for non-PII."""
    non_pii_cues = ",".join(NON_PII_CUES)
    templates = [
        ("", cues, fmt)
        for fmt in _HARD_NEGATIVE_FORMATS
        for cues in ("", "", non_pii_cues)
    ]
    for kind, formats in _DISTINCTIVE_FORMATS.items():
        templates += [
            (kind, cues, fmt)
            for fmt in formats
            for cues in ("", "", ",".join(CUES[kind]))
        ]
        is_always_pii = kind in ("email", "iban")
        templates += [
            (kind if is_always_pii else "", non_pii_cues, fmt) for fmt in formats
        ]
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        templates += [(kind, ",".join(CUES[kind]), fmt) for fmt in formats] * 2
        templates += [
            ("", cues, fmt) for fmt in formats for cues in ("", "", non_pii_cues)
        ]
    return templates


def _random_int(bound: Column | int, *salt: Column | int) -> Column:
    return pmod(F.hash("id", *map(lit, salt)), lit(bound))


def _random_choice(options: Sequence[str], salt: int) -> Column:
    return split(lit("\0".join(options)), "\0")[_random_int(len(options), salt)]


def _fill_template(template: Column, salt: int) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def sample_char(symbol: Column, index: Column) -> Column:
        alphabet = coalesce(alphabets[symbol], symbol)
        return substr(
            alphabet,
            _random_int(greatest(length(alphabet), lit(1)), salt, index) + 1,
            lit(1),
        )

    # Vary word lengths so that the model cannot distinguish formats by length alone.
    resized_template = replace(
        template, lit("~~"), repeat(lit("~"), _random_int(4, salt) + 1)
    )
    return array_join(transform(split(resized_template, ""), sample_char), "")
