"""Texts that are full of matches, have no spaces or look like special tokens."""

from __future__ import annotations

import random
import time

from tokenizers import Tokenizer

from hatelens.llm import credentials, language_id, packing, personal_data, token_counts, word_tokens
from hatelens.llm.word_tokens import LONGEST_REMEMBERED, WordIds


def test_ids_equal_the_tokenizers_for_text_that_looks_like_special_tokens(monkeypatch):
    monkeypatch.setattr(word_tokens, "GENERATION", 20)  # so that words are forgotten and learned again
    tokenizer_json = packing.read_tokenizer()
    tokenizer, words = Tokenizer.from_str(tokenizer_json), WordIds(tokenizer_json)
    random.seed(1)
    parts = ["Hello", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "\n", "\t", "It's", "É", "abc.", "X!?", "<|startoftext|>",
             "ß", "'S", "a" * 50 + ".", "你好" * 30, "W\u030a", "e\u0301", "'ll", "7", "ệ#", "İ", "\u212b", "Σ"]
    for _ in range(2000):
        text = "".join(random.choices(parts, k=random.randint(1, 8)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_texts_without_spaces_are_not_remembered():
    words, counter = WordIds(packing.read_tokenizer()), token_counts.PieceCounter((("▁", -3.0), ("好", -2.0)))
    for i in range(20):
        text = chr(0x4E00 + i) * 3000 + " ok"
        words.encode(text)
        assert counter.count(text) == 1 + 3 * 3000 + 3
    assert max(map(len, words.ids)) <= LONGEST_REMEMBERED >= max(map(len, counter.counts))


def test_only_letters_make_a_language(spark):
    docs = spark.createDataFrame([(i, "abc def " * 5, "aa") for i in range(40)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    assert [model.predict(text)[0] for text in ("½", "² ①", "٣", "a½")] == ["und", "und", "und", "aa"]


def test_personal_data_takes_time_in_proportion_to_the_text():
    # Made-up contact details.
    def seconds(parts):
        text = "call 030 123 4567 or a@b.cc, 10.0.0.1; " * parts
        start = time.perf_counter()
        candidates = personal_data.loose_candidates(text, personal_data.firm_spans(text))
        assert len(candidates) == parts
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 16 * seconds(5000)


def test_credentials_in_a_text_full_of_matches(spark):
    # Made-up credentials.
    part = "0123456789abcdef0123456789 token=abcdef1 Zx81kQp93LmN47vTz0Ab "
    docs = spark.createDataFrame([(1, "client_id=robot7 https://a.b " + part * 20_000), (1, part), (None, part)], "doc_id long, text string")
    start = time.perf_counter()
    rows = credentials.find_credentials(docs).collect()
    assert time.perf_counter() - start < 60
    assert sorted((r.n_assign, r.n_hex) for r in rows) == [(1, 1), (1, 1), (20_000, 20_000)]
    assert sorted(r.spans.count("linked") for r in rows) == [0, 0, 7]
