"""Batch encoding of texts to token ids, using a tokenizer in the `tokenizers` JSON format."""

import json
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

Encoder = Callable[[pa.Array], list[np.ndarray]]

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code points.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Cannot occur inside a word, since texts are split wherever a space follows a visible ASCII character.
WORD_SEPARATOR = "<| |>"


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> Encoder:
    """Return an encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    Plain byte-level BPE never merges across words, so each distinct word in a batch is encoded
    only once, which is several times faster. Other tokenizers encode each text in full.
    """
    config = json.loads(definition)
    if _is_plain_byte_level(config):
        return partial(_encode_by_word, _byte_level_encoding(config))
    return partial(_encode_whole, Tokenizer.from_str(definition))


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return [np.array(encoding.ids, np.uint32) for encoding in encodings]


def _encode_by_word(encoding: tiktoken.Encoding, texts: pa.Array) -> list[np.ndarray]:
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    content = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (content[1:] == 0x20) & (content[:-1] > 0x20) & (content[:-1] < 0x7F)
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    )
    words = words.dictionary_encode()

    joined = WORD_SEPARATOR.join([*words.dictionary.to_pylist(), ""])
    ids = encoding.encode_to_numpy(joined, allowed_special="all")
    separator_indices = np.flatnonzero(
        ids == encoding.encode_single_token(WORD_SEPARATOR)
    )
    token_offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    ids_by_word = pa.ListArray.from_arrays(
        token_offsets, np.delete(ids, separator_indices)
    ).take(words.indices)
    text_starts = ids_by_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets[1:-1])
    ]
    return np.split(ids_by_word.values.to_numpy(), text_starts)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        *(config[name] for name in ("normalizer", "truncation", "padding")),
        *(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_level_encoding(config: dict) -> tiktoken.Encoding:
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(char_to_byte[char] for char in token): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    special_tokens[WORD_SEPARATOR] = max(*ranks.values(), *special_tokens.values()) + 1
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
