import random
import zlib

import numpy as np
import pytest

from chartlake.llm import tokens
from chartlake.llm.id_codec import decode_ids, encode_ids
from chartlake.llm.token_files import read_token_files, write_token_files
from chartlake.llm.tokens import vocabulary_path, word_encoder


@pytest.mark.parametrize("ids", [
    [], [0], [65535], [7] * 5000, [0, 65535] * 3000, list(range(3000)) * 2,
    np.random.default_rng(1).integers(0, 65536, 20_000), np.random.default_rng(2).geometric(0.01, 70_000),
])
def test_frames_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    assert (decode_ids(encode_ids(ids)) == ids).all()


def test_carries_run_into_earlier_words():
    rng = np.random.default_rng(4)
    for ids in ([0] * 9 + [9] * 50_000, np.where(rng.random(200_000) < 0.001, rng.integers(0, 300, 200_000), 299)):
        assert (decode_ids(encode_ids(np.array(ids, dtype="<u4"))) == ids).all()


def test_repeats_take_few_bits():
    ids = np.tile(np.random.default_rng(3).integers(0, 40_000, 50), 2000)
    assert len(encode_ids(ids)) < len(ids)


def test_damage_is_found():
    # Bytes are flipped on purpose to imitate a damaged file.
    frame = bytearray(encode_ids(np.arange(9000) % 301))
    frame[-40] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(frame))


def test_files_hold_every_document(spark, make_docs, tmp_dir):
    texts = [None, "", "A b, c.", " <|endoftext|> it's", "\n", "été " * 3000, "A b, c."] * 3
    write_token_files(make_docs([(i * 8 % 21, t) for i, t in enumerate(texts)]), f"{tmp_dir}/t", frame_ids=50)
    rows = sorted(read_token_files(spark, f"{tmp_dir}/t").collect())
    by_id = {i * 8 % 21: t for i, t in enumerate(texts)}
    tokenizer, start = word_encoder(vocabulary_path()).tokenizer, 0
    assert [r["doc_id"] for r in rows] == list(range(21))
    for r in rows:
        ids = np.array(tokenizer.encode(by_id[r["doc_id"]] or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += r["n_tokens"]


def test_files_of_an_empty_table(spark, make_docs, tmp_dir):
    write_token_files(make_docs([]), f"{tmp_dir}/t")
    assert read_token_files(spark, f"{tmp_dir}/t").count() == 0


def test_an_encoder_keeps_no_more_words_than_asked():
    path = vocabulary_path()
    few, texts = word_encoder(path, 100), [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(100)]
    assert list(few.encode(texts)) == list(word_encoder(path).encode(texts))
    assert len(few.known) <= 100 and len(few.older) <= 100
    assert word_encoder(path, 100) is word_encoder(path, 100)


def test_words_with_marks_and_other_letters_are_encoded_like_the_whole_text(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    encoder = tokens.WordEncoder(vocabulary_path())
    rng = random.Random(8)
    signs = [chr(c) for c in (*range(33, 0x250), 0x301, 0x3A3, 0x1E9E)]
    texts = [" ".join("".join(rng.choices(signs, k=rng.randrange(1, 6))) + rng.choice(["", ".", "!!", "'s", "'-"]) for _ in range(30)) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_words_of_many_texts_are_spelled_once_however_small_the_cache():
    class Counting:
        def __init__(self, model):
            self.model, self.words = model, []

        def tokenize(self, word):
            self.words.append(word)
            return self.model.tokenize(word)

    encoder = tokens.WordEncoder(vocabulary_path(), 50)
    encoder.model = Counting(encoder.model)
    letters = "abcdefghijklmnopqrst"
    texts = [" ".join(f"{a}{b}{mark}" for b in letters) for mark in ("", ",", ".") for a in letters]
    assert len(list(encoder.encode(texts))) == len(texts)
    assert len(encoder.model.words) == len(letters) ** 2
