"""Byte-pair encoding and decoding using a compiled tokenization automaton.

Supports ``tokenizer.json`` files that use an end-of-word suffix and discard whitespace, and
produces the same token ids as the tokenizers library.
"""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from orderloom.llm.arrays import counts_to_offsets
from orderloom.llm.bpe_automaton import TokenAutomaton
from orderloom.llm.tasks import to_list_array, apply_text_udf, prepare_workers
from orderloom.llm.words import to_byte_buffer

# Each distinct word is encoded once per block, so larger blocks save work but use more memory.
ENCODING_BLOCK_BYTES = 2 << 20

# Byte-level BPE maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTABLE.index(byte) if byte in _NON_PRINTABLE else byte)
    for byte in range(256)
]
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters, dashes and quotes, which behave the same in all Unicode versions.
_PLAIN_WORD = r"^[\x21-\x7E\xA1-\x{17F}\x{2010}-\x{2027}]*$"
_WORD_END = "\n"


class Tokenizer:
    """A BPE tokenizer with compiled merges. Raises ``ValueError`` for unsupported configs."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        word_end_tokens = [
            name + model["end_of_word_suffix"] for name in _BYTE_TO_UNICODE
        ]
        names = [
            *_BYTE_TO_UNICODE,
            *word_end_tokens,
            *(left + right for left, right in merges),
        ]
        name_to_label = {name: label for label, name in enumerate(names)}
        pairs = [(name_to_label[left], name_to_label[right]) for left, right in merges]
        if len(name_to_label) < len(names) or any(
            max(p) >= merged_label for merged_label, p in enumerate(pairs, 512)
        ):
            raise ValueError("each token must come from one merge of earlier tokens")
        self.automaton = TokenAutomaton(512, pairs)
        self._ids = np.array([model["vocab"][name] for name in names], np.int32)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        id_to_name = {
            token_id: name
            for name, token_id in (model["vocab"] | self._special).items()
        }
        self._names = pa.array(
            [id_to_name.get(token_id) for token_id in range(max(id_to_name) + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null texts produce no tokens."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = self._encode_words(dict_encoded.dictionary)
        word_ids = to_list_array(ids, offsets).take(dict_encoded.indices)
        return (
            word_ids.flatten().to_numpy(),
            word_ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens. Null and unknown ids are skipped."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        names = self._names.take(pa.array(flat_ids, mask=is_unknown))
        offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        if names.null_count:
            offsets = counts_to_offsets(
                names.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(names.drop_null(), offsets), " ")

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        piece_list = self._split_plain(words.filter(is_plain))
        piece_list += self._split_others(words.filter(pc.invert(is_plain)).to_pylist())
        pieces = pa.array(piece_list, pa.string())
        is_word_end = pc.equal(pieces, _WORD_END).to_numpy(zero_copy_only=False)
        dict_encoded = pieces.filter(~is_word_end).dictionary_encode()
        piece_ids = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        word_offsets = np.append(0, np.flatnonzero(is_word_end) - np.arange(len(words)))
        word_ids = to_list_array(
            piece_ids.flatten(), piece_ids.offsets.to_numpy()[word_offsets]
        )
        ordered_ids = word_ids.take(
            pc.sort_indices(pc.array_sort_indices(is_plain, order="descending"))
        )
        return ordered_ids.flatten(), ordered_ids.offsets.to_numpy()

    def _split_plain(self, words: pa.Array) -> list[str]:
        """Pre-tokenize plain words in one regex pass, emitting ``_WORD_END`` after each word."""
        buffer, _ = to_byte_buffer(pc.binary_join_element_wise(words, "", _WORD_END))
        return regex.findall(
            f"{_WORD_END}|{self._pattern}", buffer.tobytes().decode().lower()
        )

    def _split_others(self, words: list[str]) -> list[str]:
        """Pre-tokenize arbitrary words using the Unicode tables the vocabulary was built with.

        Emits ``_WORD_END`` after each word. A special token becomes a single piece, marked by a
        leading space.
        """
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pieces = []
        for word in words:
            for part in special_pattern.split(word):
                if part in self._special:
                    pieces.append(f" {part}")
                else:
                    pre_tokens = splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                    pieces.extend(piece for piece, _ in pre_tokens)
            pieces.append(_WORD_END)
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pieces)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += 256
        labels, offsets = self.automaton.encode(symbols, offsets)
        encoded = to_list_array(self._ids[labels], offsets)
        for token, token_id in self._special.items():
            if (is_special := pc.equal(pieces, f" {token}")).true_count:
                encoded = pc.if_else(
                    is_special, pa.scalar([token_id], encoded.type), encoded
                )
        return encoded


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a ``tokenizer.json`` file. It only needs to exist on the driver."""
    return Tokenizer(json.loads(Path(path).read_text(encoding="utf-8")))


@lru_cache(maxsize=2)
def shared_tokenizer(context: SparkContext, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the tokenizer to the executors once. Its size depends only on the vocabulary."""
    return context.broadcast(tokenizer)


def encode_texts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle.

    Null and blank texts produce no tokens. Special tokens are never inserted, but any that appear
    literally in a text are encoded as their ids.
    """
    broadcast_tokenizer = shared_tokenizer(
        documents.sparkSession.sparkContext, tokenizer
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        return to_list_array(*broadcast_tokenizer.value.encode(texts))

    return documents.withColumn(
        "token_ids", apply_text_udf(encode, "array<int>", ENCODING_BLOCK_BYTES)
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the space-separated vocabulary entries for ``token_ids``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast_tokenizer = shared_tokenizer(
        encoded_df.sparkSession.sparkContext, tokenizer
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return encoded_df.withColumn("decoded", decode("token_ids"))


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    split, byte_level = steps if len(steps) == 2 else ({}, {})
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a BPE model with word ends": model["type"] == "BPE"
        and model["end_of_word_suffix"],
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "NFC and lower case": (config["normalizer"] or {}).get("normalizers")
        == _NORMALIZERS,
        "a pattern that matches words": split.get("invert")
        and split["behavior"] == "Removed",
        "plain byte-level symbols": byte_level.get("type") == "ByteLevel"
        and not any(map(byte_level.get, ("add_prefix_space", "use_regex"))),
        "literal special tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
        "no decoder": config["decoder"] is None,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")
