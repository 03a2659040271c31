"""Cleaning rules: golden cases on invented dictionaries, and a brute-force check on the tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hatelens.functions import text as X
from hatelens.operators.cleaning import dictionary_entries, kept, with_words
from hatelens.plans import text as TX
from tests import brute

# A small invented dictionary set exercising the rules.
LEXICON = ["chung_ta", "hom_nay", "xin_chao_ban"]
SLANG = {"ko": "không", "zo": "vo", "keke": "ce ce", "ce": "cê", "cta": "chúng ta", "hong": "không",
         "hong kong": "hồng kông", "nul": None}
STOP = ["không", "chúng", "chung_ta", "a "]


def clean(spark, texts):
    d = dictionary_entries(
        lexicon=spark.createDataFrame([(w,) for w in LEXICON], "word string"),
        slang=spark.createDataFrame(list(SLANG.items()), "slang string, expansion string"),
        stop_words=spark.createDataFrame([(w,) for w in STOP], "word string"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, content string")
    out = with_words(df, "content", "words", d).select("id", kept("words").alias("toks")).orderBy("id").collect()
    return [" ".join(r["toks"]) for r in out]


@pytest.mark.parametrize("text,expected", [
    ("ko đẹp", "đẹp"),               # the expansion is a stop word
    ("Ko đẹp", "Ko đẹp"),            # case-sensitive
    ("zo", "vo"),
    ("keke", "ce ce"),               # not recursive
    ("cta", "ta"),                   # expansion re-split, one word dropped
    ("chung ta đẹp đẹp", "đẹp đẹp"),  # segmented compound is a stop word; repeats stay
    ("hong kong", "kong"),           # no phrase search
    ("nul x", "x"),                  # a null expansion removes the token
    ("xin chao ban hom nay", "xin_chao_ban hom_nay"),
    ("xin chao, ban", "xin chao , ban"),  # punctuation never joins
    ("", ""),
    (None, ""),
])
def test_golden_cleaning(spark, text, expected):
    assert clean(spark, [text]) == [expected]


def test_tokenizer_keeps_marks_and_splits_emoji(spark):
    df = spark.createDataFrame([("Café ❤️ x_y, z w",)], "t string")
    assert df.select(X.tokenize(F.col("t"))).first()[0] == ["Café", "❤", "️", "x_y", ",", "z", "w"]


def test_whitespace_split_includes_no_break_space(spark):
    df = spark.createDataFrame([("a b  c\td ",)], "t string")
    assert df.select(X.whitespace_split(F.col("t"))).first()[0] == ["a", "b", "c", "d"]


def test_entries_match_exactly(spark):
    slang = {"it's": "a 'b'", "back": "c\\d e", "plain": None, "$": "$2", "😀": "ô"}
    d = dictionary_entries(slang=spark.createDataFrame([*slang.items(), (None, "never")], "slang string, expansion string"))
    df = spark.createDataFrame([("plain plai $ 😀 back Back",), (None,), ("",), ("plain plai $ 😀 back Back",)], "content string")
    got = [[w.expanded for w in r.words] for r in with_words(df, "content", "words", d).collect()]
    long = [[], ["plai"], ["$2"], ["ô"], ["c\\d", "e"], ["Back"]]
    assert sorted(got) == sorted([long, long, [], []])


@pytest.fixture(scope="module")
def odd_dir():
    from tests.conftest import data_root
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _dictionaries(path):
    lex = set(pd.read_parquet(f"{path}/word_lexicon.parquet").word)
    sl = brute.slang_map(pd.read_parquet(f"{path}/slang_terms.parquet").itertuples(index=False))
    stop = set(pd.read_parquet(f"{path}/stop_words.parquet").word)
    return lex, sl, stop


def test_clean_corpus_matches_brute_force(spark, odd_dir):
    c = pd.read_parquet(f"{odd_dir}/annotated_comments.parquet")
    lex, sl, stop = _dictionaries(odd_dir)
    got = {r.id: r.clean_text for r in TX.clean_corpus_text(spark, odd_dir).collect()}
    expected = {i: brute.clean(t, lex, sl, stop) for i, t in zip(c.id, c.content)}
    assert got == expected


def test_segment_words_matches_brute_force(spark, odd_dir):
    c = pd.read_parquet(f"{odd_dir}/annotated_comments.parquet")
    lex, _, _ = _dictionaries(odd_dir)
    got = {r.id: list(r.tokens) for r in TX.segment_words(spark, odd_dir).collect()}
    assert got == {i: brute.segment(brute.tokenize(t), lex) for i, t in zip(c.id, c.content)}


def test_stop_word_hits_match_brute_force(spark, odd_dir):
    c = pd.read_parquet(f"{odd_dir}/annotated_comments.parquet")
    lex, sl, stop = _dictionaries(odd_dir)
    exp = {}
    for split, t in zip(c.split, c.content):
        toks = brute.expand(brute.segment(brute.tokenize(t), lex), sl)
        a, b = exp.get(split, (0, 0))
        exp[split] = (a + len(toks), b + sum(x in stop for x in toks))
    got = {r.split: (r.tokens, r.dropped) for r in TX.stop_word_hit_count(spark, odd_dir).collect()}
    assert got == exp


def test_top_tokens_match_brute_force(spark, odd_dir):
    from collections import Counter
    c = pd.read_parquet(f"{odd_dir}/annotated_comments.parquet")
    lex, sl, stop = _dictionaries(odd_dir)
    cols = ["individual", "groups", "religion", "race", "politics"]
    valid = c.dropna(subset=cols)
    valid = valid[valid[cols].isin([0, 1, 2, 3]).all(axis=1)]
    counts = {}
    for _, row in valid.iterrows():
        toks = [t for t in brute.clean(row.content, lex, sl, stop).split(" ") if t]
        for t in cols:
            if row[t] > 0:
                counts.setdefault((t, int(row[t])), Counter()).update(toks)
    exp = set()
    for (t, lv), cnt in counts.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        exp |= {(t, lv, i + 1, tok, n) for i, (tok, n) in enumerate(ranked)}
    got = {tuple(r) for r in TX.top_tokens_by_level(spark, odd_dir).collect()}
    assert got == exp


def test_segment_sentences_never_joins_across_sentences(spark, tmp_path):
    # Invented corpus and lexicon for this test.
    pd.DataFrame({"id": [1, 2], "content": ["xin chao. ban hom nay", "hom\nnay xin chao!"],
                  "individual": [0, 0], "groups": [0, 0], "religion": [0, 0], "race": [0, 0], "politics": [0, 0],
                  "split": ["train", "train"]}).astype({"individual": "int32", "groups": "int32", "religion": "int32",
                                                        "race": "int32", "politics": "int32"}) \
        .to_parquet(tmp_path / "annotated_comments.parquet")
    pd.DataFrame({"word": ["xin_chao", "chao_ban", "hom_nay"], "freq": [1, 1, 1]}).to_parquet(
        tmp_path / "word_lexicon.parquet")
    got = {r.id: r.text for r in TX.segment_sentences(spark, str(tmp_path)).collect()}
    assert got == {1: "xin_chao . ban hom_nay", 2: "hom nay xin_chao !"}
