"""A common interface for tokenizer files, and text segmentation that does not change the resulting tokens."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm.arrays import RaggedArray

# Segmentation is enabled only if this text pre-tokenizes to the same words with and without it.
PROBE_TEXT = "It's  one of the\tfew, 12 345 cases ,\n\n of New York.\nÉté. \r\n é ΟΔΟΣ. 中文 (x) 's \n end... "

# Latin, Greek and Cyrillic letters, except the few whose normalized form contains non-letters.
_LETTERS = "".join(
    c
    for c in map(chr, range(0x500))
    if (c + unicodedata.normalize("NFKC", c.lower())).isalpha()
)


def _build_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table of whether two consecutive UTF-8 bytes can end one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_SPACE_SUFFIX_TABLE = _build_suffix_table(
    "".join(filter(str.isspace, map(chr, range(0x3001))))
)
_LETTER_SUFFIX_TABLE = _build_suffix_table(_LETTERS)


def split_segments(texts: RaggedArray) -> RaggedArray:
    """Split UTF-8 texts at positions where a word-level pre-tokenizer is guaranteed to end a word.

    Splits occur before a space or line feed that follows non-whitespace, and before a period or comma
    between a letter and such a split. Whitespace runs are never split, since they may be tokens.
    """
    content = texts.values

    def is_preceded_by(suffix_table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return suffix_table[
            content.take(offsets - 2, mode="clip"),
            content.take(offsets - 1, mode="clip"),
        ]

    space_offsets = (
        np.flatnonzero((content[1:] == ord(" ")) | (content[1:] == ord("\n"))) + 1
    )
    punctuation_offsets = (
        space_offsets[np.isin(content[space_offsets - 1], list(b".,"))] - 1
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[space_offsets[~is_preceded_by(_SPACE_SUFFIX_TABLE, space_offsets)]] = (
        True
    )
    is_boundary[
        punctuation_offsets[is_preceded_by(_LETTER_SUFFIX_TABLE, punctuation_offsets)]
    ] = True
    is_boundary[texts.offsets] = True
    return RaggedArray(content, np.flatnonzero(is_boundary))


class SentencePieceVocabulary:
    """A ``sentencepiece`` model. Its tokens may span words, so texts are not segmented."""

    takes_segments = False

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        return self._processor.encode(texts, num_threads=1)


class JsonVocabulary:
    """A ``tokenizers`` file. ``takes_segments`` indicates whether :func:`split_segments` is safe for it."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_unsafe_added_tokens = any(
            token.rstrip
            or token.content.isalpha()
            or re.search(r"[\s.,]", token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        segments = (
            segment.tobytes().decode()
            for segment in split_segments(RaggedArray.of_bytes(pa.array([PROBE_TEXT])))
        )
        segmented_words = [
            word for segment in segments for word in self._words(segment)
        ]
        self.takes_segments = (
            not has_unsafe_added_tokens and segmented_words == self._words(PROBE_TEXT)
        )
        self._spelling = self._learn_spelling() if self.takes_segments else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text.

        Pre-tokenization dominates the library's run time, so a text that is just a space and a word takes
        a fast path directly to the model. The other texts go through the full pipeline as one batch.
        """
        plain_matches = list(map(self._plain_word.fullmatch, texts))
        slow_path_texts = [
            text for text, is_plain in zip(texts, plain_matches) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(slow_path_texts, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(text.translate(self._spelling))]
                if is_plain
                else next(encodings).ids
            )
            for text, is_plain in zip(texts, plain_matches)
        ]

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the words passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Map the leading space and each letter to its pre-tokenized form, skipping position-dependent letters."""
        space_prefix = self._words(" a")[0].removesuffix("a")
        translation_table = {ord(" "): space_prefix}
        for letter in _LETTERS:
            mapped = "".join(self._words(f" {letter}")).removeprefix(space_prefix)
            if self._words(f" {letter}a{letter}{letter}") == [
                f"{space_prefix}{mapped}a{mapped}{mapped}"
            ]:
                translation_table[ord(letter)] = mapped
        return translation_table


VOCABULARY_CLASSES = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
