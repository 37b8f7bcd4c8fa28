"""SentencePiece encoding with merge dropout: equal to the library without it, lossless with it."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwise.llm import piece_dropout

# Made-up texts, with signs that tokenizers treat specially.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two  spaces and a line end \n \n",
    "tab\tand\r\nCRLF",
    "<s> </s> <unk> <0x41>",
    "Straße, naïve, 漢字 \U0001f600 ﬁ",
    "\0 and \0a",
    "a" * 1000,
    " ",
    "",
    "repeated words repeated words repeated words",
]
OWN_SIGN = "a▁b ▁"


@pytest.fixture(scope="module")
def proto():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def model(proto):
    return piece_dropout.PieceModel(proto)


def test_without_dropout_equals_the_library(model):
    assert model.encode(TEXTS, 0, 0.0).to_pylist() == model.processor.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_every_segmentation_is_restored(model, dropout):
    texts = [*TEXTS, OWN_SIGN]
    pieces = model.encode(texts, 1, dropout).to_pylist()
    assert model.decode(pieces) == texts
    assert model.encode(texts, 1, dropout).to_pylist() == pieces


def test_seeds_vary_the_pieces(model):
    assert len({str(model.encode(TEXTS[:1], seed, 0.3)) for seed in range(8)}) > 4


def test_every_occurrence_is_cut_on_its_own(model):
    word = "internationalization"
    pieces = model.encode([" ".join([word] * 300)], 4, 0.1).to_pylist()[0]
    plain = model.processor.encode(word)
    cuts, own = [], []
    for piece in pieces:
        if own and model.processor.id_to_piece(piece).startswith("▁"):
            cuts.append(tuple(own))
            own = []
        own.append(piece)
    assert len(set(cuts)) > 10 and tuple(plain) in cuts
    copies = model.encode([TEXTS[0]] * 50, 4, 0.1, list(range(50))).to_pylist()
    assert len({tuple(c) for c in copies}) > 10


def test_decoding_equals_the_library(model):
    pieces = [[1, 5, 700, 2], [model.first_byte + 0xFF, 900], [0], [], *model.encode(TEXTS, 1, 0.2).to_pylist()]
    assert model.decode(pieces) == model.processor.decode(pieces)


def test_skips_come_at_the_dropout_rate():
    keys = np.arange(200_000, dtype=np.uint64)
    gaps = piece_dropout._Skips(0.1).gaps(keys, 0)
    assert abs((gaps == 0).mean() - 0.1) < 0.005 and abs(gaps.mean() - 9) < 0.2
    assert not piece_dropout._Skips(1.0).gaps(keys, 1).any()


def test_heap_and_steps_agree(model, monkeypatch):
    stepwise = model.encode(TEXTS, 3, 0.3).to_pylist()
    model.known = {}
    monkeypatch.setattr(piece_dropout, "LONG_WORD", 0)
    assert model.encode(TEXTS, 3, 0.3).to_pylist() == stepwise
    model.known = {}


def test_documents_of_a_table(spark, proto):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, OWN_SIGN, None])] + [(None, "no id", 1), (0, TEXTS[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    found = piece_dropout.encoded_documents(docs, proto, seed=5)
    assert found.count() == len(rows) and found.where("not restored").count() == 0
    assert found.where("n_pieces = 0").count() == 2
    assert piece_dropout.encoded_documents(docs.limit(0), proto).count() == 0
    assert docs.select(piece_dropout.encode(F.col("text"), proto, dropout=0).alias("p")).where("size(p) > 0").count() == 12
