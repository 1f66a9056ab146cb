"""Batch BPE encoding with end-of-word suffixes, matching the output of the ``tokenizers`` library.

This kind of tokenizer drops whitespace, so a text's ids are the concatenated ids of its words, and each distinct word
is encoded once. Words whose normalization is just lowercasing take a fast path that replays the merges. All others,
such as those with combining marks or special tokens, fall back to the library, which is much slower.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from partyloom.llm.arrays import unpack_binary_column, release_memory, gather_sequences
from partyloom.llm.merges import Merges

# Printable ASCII, Latin-1 and Latin Extended-A letters (except the dotted capital I), Cyrillic, dashes and quotes.
_PLAIN_CHAR_PATTERN = "[!-~À-įı-ſЀ-џ‐-‧]"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


class WordBpe:
    """A BPE tokenizer built from the JSON string ``definition``."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        eow_suffix = config["model"].get("end_of_word_suffix")
        normalizers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if not eow_suffix or normalizers != _NORMALIZERS:
            raise ValueError("expected a lower-casing BPE with word ends")
        self._definition, self._library = definition, None
        self._pattern = _expand_unicode_classes(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [vocabulary[char + suffix] for char in _bytes_to_unicode()], np.int32
            )
            for suffix in ("", eow_suffix)
        )
        self.ends_word = np.ones(
            max(*vocabulary.values(), *self._specials.values()) + 1, bool
        )
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if not token.endswith(eow_suffix)
            ]
        ] = False
        self.id_type = np.min_scalar_type(len(self.ends_word) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text. No special tokens are added."""
        occurrences, counts = _split_words(texts)
        release_memory()
        words = occurrences.dictionary
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_CHAR_PATTERN}*$")
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        encoded = self._by_replay(words.filter(is_plain)), self._by_library(
            words.filter(pc.invert(is_plain))
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        positions = (
            np.where(
                is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum()
            ).astype(np.int32)
            - 1
        )
        gather_indices = positions.take(occurrences.indices.to_numpy())
        return gather_sequences(
            ids.astype(self.id_type), lengths, gather_indices, counts
        )

    def _by_replay(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokenize all words in one regex pass, using a space as the word terminator, then apply the merges."""
        word_bytes, _ = unpack_binary_column(
            pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        )
        pieces = pa.array(
            re.findall(f"{self._pattern}| ", word_bytes.tobytes().decode().lower()),
            pa.string(),
        )
        is_piece = pc.not_equal(pieces, " ")
        counts = (
            np.diff(
                np.flatnonzero(~is_piece.to_numpy(zero_copy_only=False)), prepend=-1
            )
            - 1
        )
        pieces = pieces.filter(is_piece).dictionary_encode()
        release_memory()
        piece_bytes, lengths = unpack_binary_column(pieces.dictionary)
        symbols = self._inner_ids.take(piece_bytes)
        last_indices = lengths.cumsum() - 1
        symbols[last_indices] = self._final_ids.take(piece_bytes[last_indices])
        ids, lengths = gather_sequences(
            *self._merges.replay(symbols, lengths), pieces.indices.to_numpy(), counts
        )
        return ids, lengths.astype(np.int32)

    def _by_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(words) and self._library is None:
            self._library = Tokenizer.from_str(self._definition)
        ids = [
            np.array(
                self._library.encode(word.as_py(), add_special_tokens=False).ids,
                np.int32,
            )
            for word in words
        ]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.array(
            [len(token_ids) for token_ids in ids], np.int32
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    return (
        word_lists.flatten().dictionary_encode(),
        word_lists.value_lengths().to_numpy(),
    )


def _expand_unicode_classes(pattern: str) -> str:
    """Expand Unicode properties in the character classes of ``pattern`` so the faster ``re`` module can run it."""
    plain_chars = "".join(
        re.findall(_PLAIN_CHAR_PATTERN, "".join(map(chr, range(0x10000))))
    )
    unicode_class = r"(?<=\[[^][]*)\\p\{\w+\}"
    return regex.sub(
        unicode_class,
        lambda match: re.escape("".join(regex.findall(match[0], plain_chars))),
        pattern,
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: printable bytes to themselves, the rest sequentially from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    ]
