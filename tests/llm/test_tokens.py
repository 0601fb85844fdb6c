"""Ids gathered per word equal those of the tokenizer on whole texts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_root
from venuelens.llm import tokens
from venuelens.llm.blocks import text_blocks

ENCODER = tokens.Encoder(tokens.vocabulary_path())
ALPHABET = " \t\n \x00\x01\x1cabsStTeK1２9'’.,!-<|>ßéÉ́̈ΣσİǅКK中…—«🙂"


def ids_of(texts, size=1 << 20):
    out = []
    for block in text_blocks(pa.array(texts, pa.string()), size):
        ids, counts = ENCODER.encode_block(block)
        end = 0
        for n in counts:
            out.append(ids[end : end + n].tolist())
            end += n
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=30) | st.text(max_size=10), min_size=1, max_size=5))
def test_made_up_texts(texts):
    assert ids_of(texts) == [ENCODER.encode(t) for t in texts]


def test_special_strings_and_nulls():
    texts = ["a<|endoftext|>b", None, "", "it's <|STARTOFTEXT|> 'tis", "x", "   "]
    assert ids_of(texts, 4) == [ENCODER.encode(t or "") for t in texts]


def test_documents():
    texts = pq.read_table(f"{data_root()}/sf0.001/documents.parquet")["text"].to_pylist()
    assert ids_of(texts) == [ENCODER.encode(t or "") for t in texts]
