import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventflow.llm import bpe
from eventflow.llm import token_files as T


@pytest.mark.parametrize("n", [0, 1, 2, 1023, 1024, 1025, 20_000])
def test_ids_survive_packing(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 16, n), np.full(n, 65535), np.zeros(n), rng.zipf(1.3, n) % 49408, np.arange(n) % 7):
        ids = ids.astype(np.int32)
        lengths = np.array([n]) if n else np.array([], int)
        data = T.pack_file(np.arange(len(lengths)), lengths, ids)
        assert np.array_equal(T.unpack_file(data)[2], ids)


def test_predictable_ids_shrink_and_damage_is_found():
    data = T.pack_file(np.array([5]), np.array([20_000]), np.tile([7, 300, 9000, 41_000], 5000))
    assert len(data) < 10_000
    broken = bytearray(data)
    broken[-9] ^= 1  # made up for this test: one flipped bit
    with pytest.raises(ValueError, match="block 19 is damaged"):
        T.unpack_file(bytes(broken))


def test_common_ids_take_less_room_than_with_zlib():
    ids = (np.random.default_rng(3).zipf(1.2, 200_000) * 7919 % 40_009).astype(np.int32)
    data = T.pack_file(np.array([5]), np.array([len(ids)]), ids)
    assert np.array_equal(T.unpack_file(data)[2], ids)
    assert len(data) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_each_word_goes_to_the_library_once():
    vocabulary = bpe.vocabulary_text()
    encoder, library = T.LibraryEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    # Made up for this test: words that differ in case and punctuation only, and letters with separate accents.
    for texts in (["The end. the END, it's 'the' end's.", None, "", "the\x85end\x1c. É é 12a ß"],
                  ["J\u030c j\u030c. E\u0301 <|endoftext|>x. <|ENDOFTEXT|> The"]):
        assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {"the", "end"} <= set(encoder) and not {"end.", "END,"} & set(encoder)


def test_documents_read_back_in_order(spark, tmp_path):
    texts = ["", None, "One two, THREE's 12 é", "x\x1cy <|endoftext|>z", "#", "word " * 30_000, " \n"] * 5
    rows = [(i * 7 % 35, t, 1) for i, t in enumerate(texts)] + [(None, "not written", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in T.token_file_round_trip(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want, start = [], 0
    for doc_id, text, _ in sorted(rows[:-1], key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [T.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
