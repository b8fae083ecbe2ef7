"""Encoding and decoding with a BPE vocabulary that marks word ends.

A task takes its partition in chunks of bounded size. It reduces a chunk to its distinct words,
merges all of them together (see ``merges``), and lays their tokens out again in the order of the
texts. Nothing is shuffled. The vocabulary file is read where the job is started and sent with it.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from revspine.llm.arrays import (
    counts_to_offsets,
    rebatch_by_size,
    get_lengths,
    to_list_array,
)
from revspine.llm.corpus import sanitize_utf8
from revspine.llm.merges import Merges

# Vocabulary files write these bytes as themselves, and the others in order as the characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=0x100)
)

# Latin-1 letters followed by plain punctuation: most words, and ones that need only be lowered and cut in two.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]*[.,;:!?]*$"
_PLAIN_PUNCTUATION = ".,;:!?"

# The forms in which an encoding can be returned.
_OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}

_TOKENS_PER_BATCH = 1 << 18


class Vocabulary:
    """A ``tokenizer.json`` for byte-level BPE with a word-end suffix, which lowers text and drops white space.

    Unusual words are normalised and cut into pieces by the rules in the file, through the
    ``tokenizers`` library, so that every script is treated as the vocabulary expects.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        described = json.loads(content)
        rules = Tokenizer.from_str(content)
        model = described["model"]
        self._normalizer = rules.normalizer
        self._cutter = rules.pre_tokenizer
        is_supported = (
            model.get("end_of_word_suffix")
            and self._normalizer
            and self._cutter
            and not rules.decoder
        )
        if not is_supported or self._pieces("Éa?. b") != ["éa".encode(), b"?.", b"b"]:
            raise ValueError(
                f"{path} is not a lower-case, byte-level BPE vocabulary with word ends and no decoder."
            )

        ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        characters = [
            chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array(
            [ids[character] for character in characters], dtype=np.int32
        )
        self._final_ids = np.array(
            [ids[character + model["end_of_word_suffix"]] for character in characters]
        )

        self._special = {
            token["content"]: token["id"] for token in described["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens = {number: token for token, number in (ids | self._special).items()}
        self._tokens = pa.array(
            [tokens.get(number) for number in range(max(tokens) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        return _concat_lists_by_group(
            self._encode_words(distinct.dictionary),
            distinct.indices,
            counts_to_offsets(get_lengths(words)),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, special ones too, joined by spaces. Ids that name no token are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        bounds = counts_to_offsets(get_lengths(token_ids))
        if tokens.null_count:
            bounds = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
        return pc.binary_join(to_list_array(bounds, tokens.drop_null()), " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Cut words into pieces and special tokens, encode those, and put each word together again."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = pc.utf8_lower(words.filter(is_plain))
        letters = pc.utf8_rtrim(plain, _PLAIN_PUNCTUATION)
        marks = pc.replace_substring_regex(plain, f"^[^{_PLAIN_PUNCTUATION}]+", "")

        parts = [
            (place, *part)
            for place, word in zip(
                np.flatnonzero(~is_plain).tolist(), words.filter(~is_plain).to_pylist()
            )
            for part in self._parts(word)
        ]
        other_places, other_pieces, special = zip(*parts) if parts else ((), (), ())
        pieces = pa.concat_arrays(
            [
                part.cast(pa.binary())
                for part in (letters, marks, pa.array(other_pieces))
            ]
        )
        owner = np.concatenate(
            (
                np.tile(np.flatnonzero(is_plain), 2),
                np.array(other_places, dtype=np.int64),
            )
        )

        distinct = pieces.dictionary_encode()
        special_ids = pa.array(
            [[number] for number in self._special.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [special_ids, self._encode_pieces(distinct.dictionary)]
        )
        choice = distinct.indices.to_numpy() + len(special_ids)
        choice[2 * len(plain) :] = np.where(
            np.array(special) < 0, choice[2 * len(plain) :], special
        )
        bounds = counts_to_offsets(np.bincount(owner, minlength=len(words)))
        return _concat_lists_by_group(
            encoded, choice[np.argsort(owner, kind="stable")], bounds
        )

    def _parts(self, word: str) -> Iterator[tuple[bytes, int]]:
        """A word's pieces, each with -1, and its special tokens, each as no bytes and its place among them."""
        for part in self._special_pattern.split(word):
            if part in self._special:
                yield b"", list(self._special).index(part)
            else:
                yield from ((piece, -1) for piece in self._pieces(part))

    def _pieces(self, text: str) -> list[bytes]:
        pieces = self._cutter.pre_tokenize_str(self._normalizer.normalize_str(text))
        return [
            piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for piece, _ in pieces
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)
        sizes = get_lengths(pieces)
        bounds = counts_to_offsets(sizes)
        symbols = self._inner_ids[data]
        last = bounds[1:][sizes > 0] - 1
        symbols[last] = self._final_ids[data[last]]
        tokens, bounds = self._merges.apply(symbols, bounds)
        return to_list_array(bounds, tokens)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("token_ids",),
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """The columns in ``keep`` and the encoding of the whole text, for every row.

    ``outputs`` chooses among ``n_tokens``, ``token_ids``, ``packed_ids`` (the ids as little-endian 32-bit
    numbers, as training code reads them) and ``decoded``, the text that the ids give back.

    No special token is added, but one that a text spells out is encoded as such. A null or blank text
    gives no tokens. Repeated rows and rows without an id are encoded like any other. A task holds
    ``chunk_bytes`` of text at a time, or one text if that is longer.
    """
    added = StructType.fromDDL(
        ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)
    )
    text = outputs[0]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, text, chunk_bytes):
            encoded = chunk.drop_columns(text).append_column(
                text, vocabulary.encode(chunk[text])
            )
            for part in rebatch_by_size([encoded], text, _TOKENS_PER_BATCH):
                forms = [
                    _format_output(name, part[text], vocabulary) for name in outputs
                ]
                yield pa.record_batch(
                    [*part.columns[:-1], *forms], [*part.schema.names[:-1], *outputs]
                )

    # The text travels under the name of an output, which no kept column has.
    rows = docs.select(
        *(name for name in keep if name not in outputs),
        sanitize_utf8(text_column).alias(text),
    )
    return rows.mapInArrow(
        encode_partition, StructType([*rows.schema.fields[:-1], *added])
    )


def decoded(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of a column of token ids: the tokens, with their word-end marks, joined by spaces; empty for null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        parts = rebatch_by_size(
            [pa.record_batch({"ids": ids})], "ids", _TOKENS_PER_BATCH
        )
        return pa.chunked_array(
            [vocabulary.decode(part["ids"]) for part in parts], pa.string()
        ).combine_chunks()

    return decode(token_ids)


def _format_output(
    output: str, token_ids: pa.ListArray, vocabulary: Vocabulary
) -> pa.Array:
    if output == "n_tokens":
        return pa.array(get_lengths(token_ids), pa.int64())
    if output == "packed_ids":
        ids = token_ids.flatten().to_numpy().astype("<u4")
        return pa.array(
            [
                ids[start:stop].tobytes()
                for start, stop in pairwise(counts_to_offsets(get_lengths(token_ids)))
            ]
        )
    return vocabulary.decode(token_ids) if output == "decoded" else token_ids


def _concat_lists_by_group(
    parts: pa.ListArray, choice: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """One list per group of ``choice``: the chosen lists of ``parts``, end to end."""
    chosen = parts.take(choice)
    return to_list_array(chosen.offsets.to_numpy()[bounds], chosen.values)
