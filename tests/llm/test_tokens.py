import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillroll.llm import bpe, records


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(bpe.read_vocabulary())


def test_ids_and_decoded_text_equal_the_librarys(library):
    draw = random.Random(1)
    pieces = [*"abc thein'sdre ÀéΣσςİ漢字 ́½Ⅷ!?#\n\t🎉ß\x1c\x85", "<|endoftext|>", "ing", "'ll", "ation", "...", "word "]
    encoder = bpe.Bpe(bpe.read_vocabulary())
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randrange(25)))  # deliberately odd text, made up for the test
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids, text
        assert encoder.decode(encoder.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


def test_letters_beside_marks_equal_the_librarys(library):
    encoders = bpe.Bpe(bpe.read_vocabulary()), records.LibraryEncoder(bpe.read_vocabulary())
    for letter in (chr(code) for code in range(0x21, 0x3000)):
        text = f"{letter}. a{letter}! {letter}E {letter}\u0301, {letter}"
        ids = library.encode(text, add_special_tokens=False).ids
        assert all(encoder.encode(text).tolist() == ids for encoder in encoders), text


def test_documents_keep_their_columns_and_get_ids(spark, library):
    docs = documents(spark, ODD_TEXTS[:7] + [prose(3, 4000)])
    made = bpe.tokenize_documents(docs)
    assert made.columns == [*(c for c in docs.columns), "ids", "n_tokens"]
    for row in made.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)


def test_records_come_back_in_order_of_the_id(spark, library, scratch):
    texts = [*ODD_TEXTS[:7], *(prose(k, 30) for k in range(60))]
    docs = documents(spark, texts).orderBy("text")
    manifest = records.write_records(docs, f"{scratch}/records", bpe.read_vocabulary())
    start = 0
    for row, (doc_id, text) in zip(records.read_records(manifest).orderBy("start").collect(), enumerate(texts), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [records.END_ID], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    part = manifest.orderBy("part").first()
    assert records.fetch_record(part.path, 2)[0] == 2


def test_a_damaged_record_is_refused(tmp_path):
    data = bytearray(records.pack_record(5, np.arange(100, dtype=np.uint32)))
    for place in (3, 40):
        damaged = data.copy()
        damaged[place] ^= 1
        (tmp_path / "file").write_bytes(damaged)
        with (tmp_path / "file").open("rb") as file, pytest.raises(ValueError):
            records.read_record(file)


def test_empty_table(spark, scratch):
    docs = documents(spark, [])
    assert bpe.tokenize_documents(docs).collect() == []
    assert records.read_records(records.write_records(docs, f"{scratch}/none", bpe.read_vocabulary())).collect() == []
