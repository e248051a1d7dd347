"""Token ids, packing and token files against whole-text encoding and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quaywise.llm.jobs import pack_documents
from quaywise.llm.packing import Limits, pack
from quaywise.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from quaywise.llm.tokens import WordEncoder, with_token_ids

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PATHS = {f: os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES}
ENCODERS = {f: (WordEncoder(path), Tokenizer.from_file(path)) for f, path in PATHS.items()}
# Made up: white space, marks and control strings in odd places.
PARTS = ["word", "Straße,", "ÀÉÎõü.", "end.\nStart", "it", ".", ",", "Word's", " ", "  ", "\n", "\t", " ", "　", "\x1c", "!?", "'s", "́", "Σ", "日本", "12", "$$$", "TEXT", "_#", "<|endoftext|>", "<|startoftext|>", "é"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join)))
def test_words_give_the_ids_of_the_whole_text(name, text):
    encoder, tokenizer = ENCODERS[name]
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole
    found = encoder.encode_all(pa.array(["a b", text, None, text]), end=b"last")
    assert found.to_pylist()[1:] == [encoder.encode(text) + b"last", b"last", encoder.encode(text) + b"last"]


def test_a_word_is_tokenized_once_whatever_marks_follow():
    encoder, asked = WordEncoder(PATHS[FILES[0]]), []
    for pieces in (encoder.other, encoder.after_space):
        pieces.encode = lambda piece, encode=pieces.encode: asked.append(piece) or encode(piece)
    encoder.encode_all(pa.array(["A word word. word$$$ word!!", "Another word, word$$$ word"]))
    assert [piece for piece in asked if "word" in piece] == [" word"]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 7, 65_536, 70_001])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32 if n == 7 else 50_257, n, dtype=np.uint32)
    sizes, data = pack_ids(ids, bits)
    assert (unpack_ids(sizes, data, n, bits) == ids).all() and len(sizes) == -(-n // 65_536) * 32 // bits


def documents(spark):
    long = "many words in one text. " * 3000
    rows = [(k, f"text number {k} " * (k % 40)) for k in range(300)] + [(300, None), (301, ""), (302, long), (302, long), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)).repartition(3)


def test_token_files_hold_all_ids_in_key_order(spark, scratch_dir):
    docs = with_token_ids(documents(spark), "text", FILES[1], end_id=2)
    expected = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in docs.collect())
    for bits in (1, 8):
        path = f"{scratch_dir}/{bits}"
        write_token_files(docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), path, plane_bits=bits)
        found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
        assert [(-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in found] == expected
        assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_token_files_of_no_rows(spark, scratch_dir):
    write_token_files(with_token_ids(documents(spark).limit(0), "text", FILES[1]), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_documents_are_packed_whole_and_tight(spark):
    docs = documents(spark).where("doc_id < 302 or doc_id is null").unionByName(documents(spark).where("doc_id = 302").limit(1)).coalesce(3)
    pieces = pack_documents(docs).collect()
    ids = {r.doc_id: bytes(r.ids) for r in with_token_ids(docs, "text", FILES[0], end_id=2).collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == ids.keys()
    for key, parts in by_doc.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[key][4 * at : 4 * (at + p.length)])
            at += p.length
        assert at == len(ids[key]) // 4 == parts[0].doc_tokens
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert sum(p.length for p in parts) <= 4096
    # All but the last sequence of each of three partitions are full but for small gaps.
    total = sum(len(i) // 4 for i in ids.values())
    assert (len(by_sequence) - 3) * (4096 - 16) <= total


def test_every_limit_holds(spark):
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 60, 2000)
    rows = [(k, bytes(4 * int(n)), int(rng.integers(0, n + 1)), "x") for k, n in enumerate(sizes)]
    # More loss-bearing tokens than an example has are as many as it has.
    asked = [(k, ids, 100_000 if loss == len(ids) // 4 else loss, c) for k, ids, loss, c in rows]
    examples = spark.createDataFrame(asked, "id int, ids binary, loss int, start string").repartition(2)
    limits = Limits(tokens=100, segments=4, loss_tokens=60)
    found = pack(examples, loss_tokens="loss", limits=limits).groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.count("*").alias("segments"), F.sum("loss_tokens").alias("loss")
    )
    most = found.agg(F.max("tokens"), F.max("segments"), F.max("loss"), F.sum("tokens"), F.sum("loss")).first()
    assert most[0] <= 100 and most[1] <= 4 and most[2] <= 60
    assert most[3] == sizes.sum() and most[4] == sum(r[2] for r in rows)
    assert pack(examples.limit(0), loss_tokens="loss", limits=limits).count() == 0
