"""Unicode code point lookup tables for vectorized character classification."""

import sys

import numpy as np
import regex

from partyloom.llm.arrays import code_points


def build_case_folding_table(char_class: str) -> np.ndarray:
    """Build a lookup table that maps code points in ``char_class`` to lowercase and all others to 0.

    The mapping preserves text length, so offsets in the result match offsets in the original text.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matched_chars = "".join(regex.findall(f"{char_class}+", all_chars))
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[code_points(matched_chars)] = code_points(
        "".join([char.lower()[0] for char in matched_chars])
    )
    return table
