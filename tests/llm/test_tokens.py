import zlib

import numpy as np
import pytest

from hexcast.llm.encoding import encoder, tokenizer_path
from hexcast.llm.packed_ids import pack, unpack
from hexcast.llm.packing import pack_pieces, pack_pool, pack_sequences
from hexcast.llm.token_counts import count_tokens
from hexcast.llm.token_files import read_token_files, write_token_files

# Made-up texts with unusual white space, letters and special strings.
TEXTS = [None, "", " ", "a  b\n\n c \n \n d", "It's I'LL 12345", "ΑΣ ΣΑΣ İ", "x\x1cy\x85z\xa0w", "é é 漢字 😀😀",
         "say <|endoftext|> twice <|endoftext|>", "<|EndOfText|>", "word " * 9000, "it's " * 3]
FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "y", 2), (3, TEXTS[3], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(name):
    encode = encoder(tokenizer_path(name))
    for text in filter(None, TEXTS):
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == encode.whole(text)


def test_counts_equal_the_library(docs):
    whole = encoder(tokenizer_path(FILES[1])).whole
    rows = count_tokens(docs, tokenizer_path(FILES[1])).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        expected = len(whole(text)) if text else 0
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 2048)


@pytest.mark.parametrize("ids", [[], [7], [2**32 - 1] * 600, list(range(0, 70000, 7)), [0] * 255 + [2**31]])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack(pack(ids)) == ids).all()


def test_token_files_round_trip(spark, docs, scratch):
    write_token_files(docs, f"file://{scratch}/out", tokenizer_path(FILES[0]))
    rows = sorted(read_token_files(spark, f"file://{scratch}/out").collect(), key=lambda row: row.start)
    whole, at = encoder(tokenizer_path(FILES[0])).whole, 0
    assert [row.doc_id for row in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = np.array([*whole(text), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_token_files_of_no_documents(spark, docs, scratch):
    write_token_files(docs.limit(0), f"file://{scratch}/none", tokenizer_path(FILES[0]))
    assert read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_packing_holds_every_id_once(docs):
    rows = pack_sequences(docs.where("doc_id <> 3"), tokenizer_path(FILES[1]), capacity=512).collect()
    whole = encoder(tokenizer_path(FILES[1])).whole
    for doc in {row.doc_id for row in rows}:
        ids, at = np.array([*whole(TEXTS[doc] or ""), 2], "<u4"), 0
        for row in sorted((row for row in rows if row.doc_id == doc), key=lambda row: row.start):
            part = ids[at:at + row.length]
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += row.length
        assert at == len(ids)
    for sequence in {row.sequence_id for row in rows}:
        pieces, at = sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset), 0
        for piece in pieces:
            assert piece.offset == at
            at += piece.length
        assert at <= 512


def test_pools_are_packed_tightly():
    sizes = np.random.default_rng(3).integers(1, 900, 800).tolist()
    groups = pack_pool(sizes, 4096)
    assert sorted(i for group in groups for i in group) == list(range(800))
    assert all(sum(sizes[i] for i in group) <= 4096 for group in groups)
    assert sum(sizes) >= 0.97 * 4096 * len(groups)


def test_large_rests_are_cut_to_fill_windows():
    groups = pack_pieces([2500] * 157, 4096)
    assert all(sum(end - start for _, start, end in group) <= 4096 for group in groups)
    assert 157 * 2500 >= 0.95 * 4096 * len(groups)
    pieces = sorted(piece for group in groups for piece in group)
    for item in range(157):
        cuts = [(start, end) for i, start, end in pieces if i == item]
        assert [0, *(end for _, end in cuts)] == [*(start for start, _ in cuts), 2500]
