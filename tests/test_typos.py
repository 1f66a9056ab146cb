"""Tests comparing the edit-distance join with a brute-force search over all pairs."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from partyloom.definitions import sql_definition
from partyloom.identity.names import similar_organization_names
from tests.support import assert_same_rows, collect_multiset, run_sql, write_tables


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None:
        return abs(len(left) - len(right)) <= max_edits
    edit_offsets = [(1, 1), (1, 0), (0, 1)] if max_edits else []
    return any(
        is_within_edit_distance(
            left[mismatch_index + a :], right[mismatch_index + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force(texts) -> Counter:
    pairs = combinations(sorted(set(texts) - {None}), 2)
    return Counter(
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for a, b in pairs
        if is_within_edit_distance(a, b, 2)
    )


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=4)])
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "\U0001f600"])
            + text[position + rng.randrange(2) :]
        )
    return text


def make_texts_with_typos() -> list[str]:
    rng = random.Random(4)
    originals = [
        "".join(rng.choices("abc", k=length)) for length in (*range(1, 24), 37, 3000)
    ]
    return (
        originals
        + [add_typos(rng, text) for text in originals for _ in range(25)]
        + [None]
    )


TEXTS = {
    "mistyped": make_texts_with_typos(),
    "all short": [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ],
    "numbered": [f"NATIONAL CHAIN STORE {number * 37} LLC" for number in range(500)],
}


def test_name_matching_ignores_case_extra_whitespace_and_placeholders(spark, tmp_path):
    names = [
        "Acme  co",
        " ACME\tCO",
        "Acne Co",
        "acmé cos",
        "NULL",
        "null ",
        "NUL",
        "",
        "A",
        None,
    ]
    table_dir = write_tables(
        tmp_path, organizations=[(None, None, name) for name in names]
    )
    assert collect_multiset(similar_organization_names(spark, table_dir)) == {
        ("ACME CO", "ACNE CO", 1): 1,
        ("ACME CO", "ACMé COS", 2): 1,
    }


def test_similar_names_match_brute_force_on_sample_export(spark, small_dir):
    non_null_keys_cte = "WITH organizations AS (SELECT * REPLACE ('' AS cabc, '' AS iabc) FROM organizations)"
    names = run_sql(
        f"{non_null_keys_cte} SELECT name_key FROM ({sql_definition('organization_keys')})",
        small_dir,
    )
    expected = brute_force(names[0].to_pylist())
    assert expected
    assert_same_rows(
        collect_multiset(similar_organization_names(spark, small_dir)), expected
    )
