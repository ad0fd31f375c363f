"""Synthetic texts and small DataFrame helpers for the LLM tests."""

from __future__ import annotations

import random
from functools import cache

import sentencepiece
import tokenizers

from cardmart.llm.tokenizer import tokenizer_path
from tests.support import make_dataframe

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

VOCABULARIES = {
    "en": "the of and to with that this which house water morning through bright walking should little river thought",
    "fr": "le la les des une dans pour avec maison rivière matin toujours lumière petite marcher pensée être très",
    "de": "der die das und nicht eine mit für Haus Wasser Morgen durch klein Fluss gehen Gedanke würde schön",
    "ru": "и в не на что это дом вода утро через маленький река идти мысль очень быть свет всегда",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "!!! ... 123",
    "  Leading and trailing  spaces   ",
    "İstanbul ÉCOLE Straße ΟΔΟΣ e\u0301 ﬁ",
    "no\u00a0 break\u2003 wide\u3000 space\x85 ▁ marked▁ \x1c end",
    "nul\x00 byte, emoji 🙂🙂 and 日本語の文章",
    "special <|endoftext|> strings<|endoftext|> <s> </s> it's they'll 're",
    "x" * 20_000,
]


def make_text(seed: int, n_words: int, language: str = "en") -> str:
    return " ".join(
        random.Random(seed).choices(VOCABULARIES[language].split(), k=n_words)
    )


def make_large_vocab_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random text from a large vocabulary so that different texts share few words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_dataframe(spark, "doc_id long, text string", *enumerate(texts))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the underlying tokenizer library."""
    return _library(name)(text or "")


@cache
def _library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
