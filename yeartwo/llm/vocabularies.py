"""Loaders for pretrained tokenizers: sentencepiece ``.model`` files and Hugging Face tokenizers ``.json`` files.

Each file is read once on the driver and its bytes are broadcast. Encoding adds no BOS or EOS tokens, applies no
truncation or padding, and handles special tokens in the text according to the library's defaults.
"""

import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from yeartwo.errors import MissingInputError, YearTwoError

MAX_FILE_BYTES = 128 << 20

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_TEXT = 512

# Encodes a batch of texts into one list of token IDs per text.
Encode = Callable[[list[str]], list[list[int]]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise YearTwoError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Read a tokenizer file and return its suffix and content, as expected by ``build_encoder``."""
    file = Path(path)
    if not file.is_file():
        raise MissingInputError([file.name], str(file.parent))
    if file.suffix not in (".json", ".model") or file.stat().st_size > MAX_FILE_BYTES:
        raise YearTwoError(
            f"Expected a .json or .model tokenizer of at most {MAX_FILE_BYTES:,} bytes: {path}"
        )
    return file.suffix, file.read_bytes()


def build_encoder(suffix: str, content: bytes) -> Encode:
    return (
        _build_sentencepiece_encoder(content)
        if suffix == ".model"
        else _build_json_encoder(content)
    )


def _build_sentencepiece_encoder(content: bytes) -> Encode:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1) if texts else []


def _build_json_encoder(content: bytes) -> Encode:
    """Build an encoder that uses tiktoken for plain byte-level BPE, since it produces the same IDs much faster.

    Falls back to Hugging Face tokenizers for other tokenizer types, long texts and texts containing special tokens.
    """

    @cache
    def get_hf_tokenizer() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_hf(text: str) -> list[int]:
        return get_hf_tokenizer().encode(text, add_special_tokens=False).ids

    config = json.loads(content)
    ranks = _merge_ranks(config)
    if ranks is None:
        return lambda texts: list(map(encode_hf, texts))
    encoding = tiktoken.Encoding(
        "bpe", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    special_tokens = [token["content"] for token in config.get("added_tokens") or []]

    def encode(texts: list[str]) -> list[list[int]]:
        batch_text = "".join(texts)
        fallback = {
            text
            for token in special_tokens
            if token in batch_text
            for text in texts
            if token in text
        }
        encode_fast = encoding.encode_ordinary
        return [
            (
                encode_hf(text)
                if len(text) > _LONG_TEXT or text in fallback
                else encode_fast(text)
            )
            for text in texts
        ]

    return encode


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE whose IDs follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    extras = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(extras)
    ):
        return None

    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable)
    }

    vocab = model["vocab"]
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged_ids = [vocab[token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or not char_to_byte.keys() <= vocab.keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
