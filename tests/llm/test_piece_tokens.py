"""The piece encoder against the library that defines its ids."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

if "TOKENIZER_DIR" in os.environ:
    import sentencepiece

    from ledgerline.llm import piece_tokens


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_tokens.piece_file())


@pytest.fixture(scope="module")
def tokens():
    return piece_tokens.PieceTokens(piece_tokens.piece_file(), most_parts=2000)


def texts(library) -> list[str]:
    rng = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    made = ["".join(rng.choices(" abcdeét\n1漢\x00▁", k=rng.randint(0, 30))) for _ in range(3000)]
    made += ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(6000)]
    made += ["".join(rng.choice([" " * rng.randint(1, 40), "ing", "the", ".", "\n", " a"]) for _ in range(8)) for _ in range(2000)]
    return made + ["", " ", "▁", "<s>", "</s>", "<0x0A>", " " * 300_000 + "end", "x" * 100_000, "ab" * 50_000, "‮漢" * 9000]


def test_same_ids_and_texts_as_the_library(library, tokens):
    for text in texts(library):
        expected = library.encode(text, add_eos=True)
        found = np.frombuffer(tokens.encode(text), "<i4").tolist()
        assert found == expected, text[:60]
        assert tokens.decode(found) == library.decode(expected), text[:60]


def test_any_ids_decode_as_in_the_library(library, tokens):
    rng = random.Random(4)
    for _ in range(5000):  # broken characters, ids without a text and the unknown id among them
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), rng.randrange(3)]) for _ in range(rng.randint(0, 7))]
        assert tokens.decode(ids) == library.decode(ids), ids


def test_encoding_a_table(spark, library, tmp_path):
    made = [None, "", "Two  words", "naïve\ttext", "Two  words"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(made)], "doc_id long, text string, ids string")
    encoded = piece_tokens.encode(rows, piece_tokens.piece_file())
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(made)}
    decoded = piece_tokens.decode(encoded, piece_tokens.piece_file())
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(made)}
    assert piece_tokens.encode(rows.limit(0), piece_tokens.piece_file()).count() == 0
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    for r in piece_tokens.encoded_documents(spark, str(tmp_path)).collect():
        ids = library.encode(made[r["doc_id"]] or "", add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert list(r) == [r["doc_id"], len(ids), *digests]
