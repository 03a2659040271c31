"""Leak search, packing, language, quality, token counts and spans on small built rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from hatelens.llm import benchmark_leaks, credentials, language_id, packing, personal_data, quality, quoted_threads, token_counts

ODD_TEXTS = [None, "", " \n ", "x" * 50_000, "a@" * 5_000, "1 " * 5_000, "é́ 日本 😀"]


def documents(spark, texts):
    """Documents with a repeated row, a row without an id, and a column whose name clashes."""
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(0, texts[0], 1), (None, texts[-1], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long").repartition(2)


def test_leaks_with_edits(spark):
    random.seed(5)
    item = " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(30))
    edited = item.replace("a", "A").replace(" ", "\n", 4)[:100] + "zz" + item[100:150] + item[152:]
    texts = ["before " + edited + " after", item[:100], "clean text " * 30, *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc_id long")
    found = [(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.find_leaks(documents(spark, texts), benchmark).collect()]
    assert found == [(0, 1, 4), (0, 1, 4)]
    left = benchmark_leaks.drop_leaking_documents(documents(spark, texts), benchmark)
    assert left.count() == len(texts)
    assert benchmark_leaks.drop_leaking_documents(documents(spark, texts), benchmark.limit(0)).count() == len(texts) + 2


def test_edit_distance_against_plain_table():
    random.seed(1)
    for _ in range(200):
        pattern, text = ("".join(random.choices("abc", k=random.randint(1, 10))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, char in enumerate(pattern, 1):
            above, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (char != other)))
        assert benchmark_leaks.least_edits(pattern, text) == min(row)


def test_packing_round_trip(spark):
    random.seed(2)
    texts = ["Don't stop. <|endoftext|> it's", *ODD_TEXTS, *[
        " ".join(random.choices(["one", "Two,", "three.", "Überfluß", "x1", "don't"], k=random.choice([3, 400, 3000]))) for _ in range(30)]]
    tokenizer_json = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces, windows = defaultdict(list), defaultdict(list)
    docs = documents(spark, texts).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    for row in packing.pack_documents(docs, tokenizer_json).collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for row in sorted(pieces[doc_id], key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:at], "<u4").tobytes())
        assert at == len(ids)
    for window in windows.values():
        ends = [0]
        for offset, length in sorted(window):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert packing.pack_documents(docs.limit(0), tokenizer_json).count() == 0


def test_differencing_balances():
    windows = packing.balanced_windows([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in window) for window in windows) == [14, 16]


def test_languages_are_told_apart(spark):
    random.seed(4)
    letters = {"aa": "abcde ", "bb": "fghij ", "cc": "klmno "}
    rows = [(i, "".join(random.choices(letters[lang], k=200)), lang) for i, lang in enumerate(list(letters) * 40)]
    rows += [(500 + i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(600, "12 34 !", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    assert all(model.predict(text)[0] == lang for i, text, lang in rows if i < 500)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    kept = {r.doc_id for r in language_id.drop_unidentified(docs).collect()}
    assert set(range(120)) <= kept and not kept & {500, 501, 502, 600}
    assert language_id.train_language_model(docs.limit(0)).predict("abc") == ("und", 0.0)


def test_quality_on_held_out_documents(spark):
    random.seed(6)
    good = [" ".join("".join(random.choices("abcdefghij", k=random.randint(2, 9))) for _ in range(80)) for _ in range(150)]
    bad = [" ".join(random.choices(["BUY!!", "NOW$$", "###"], k=80)) for _ in range(150)]
    texts = [text for pair in zip(good, bad) for text in pair] + ODD_TEXTS
    labels = spark.createDataFrame([(i, 1 - i % 2, 0.5) for i in range(300)] + [(301, None, 0.5)], "doc_id long, quality int, score double")
    found = quality.score_quality(documents(spark, texts), labels).collect()
    assert len(found) == len(texts) + 2 and all(0 <= r.score <= 1 for r in found)
    tested = [r.predicted == 1 - r.doc_id % 2 for r in found if r.held_out and r.doc_id < 300]
    assert sum(tested) > 0.95 * len(tested) > 30
    assert {r.score for r in quality.score_quality(documents(spark, texts), labels.limit(0)).collect()} == {0.5}


def test_token_counts_match_the_tokenizer(spark):
    vocabulary = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("ba", -3.0), ("aba", -6.0), ("▁ab", -7.0)]
    bytes_first = [("<unk>", -7.0)] + [(f"<0x{i:02X}>", -7.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram(bytes_first + vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    random.seed(8)
    texts = ["".join(random.choices("ab cé", k=random.randint(0, 30))) for _ in range(200)] + ODD_TEXTS
    for row in token_counts.count_tokens(documents(spark, texts), vocabulary).collect():
        text = texts[-1 if row.doc_id is None else row.doc_id] or ""
        assert (row.n_chars, row.n_tokens) == (len(text), len(tokenizer.encode(text).ids)), text


def plain_spans(patterns, text):
    return [(kind, *m.span()) for kind, (pattern, accept) in patterns.items() for m in re.finditer(pattern, text) if accept(m)]


def pieces_of_text(seed, parts, count):
    random.seed(seed)
    return ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(count)]


def test_firm_personal_data_matches_plain_regexes():
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    # Made-up fragments of addresses and numbers.
    parts = ["a", "b.c", "@", ".", "-", " ", "+1", "(555)", "0199", "4111111111111111", "10.0.0.7", "é", "%", "x@y.zz", "300"]
    for text in pieces_of_text(9, parts, 3000):
        assert personal_data.firm_spans(text) == plain_spans(patterns, text), text


def test_loose_personal_data(spark):
    # Made-up contact details.
    texts = [f"contact me by mail: someone{i} (at) example (dot) com" for i in range(20)] + ["version 1 of 20 300 4000 = 5", *ODD_TEXTS]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[3].spans == "email:20:51" and found[3].n_email == 0
    assert found[20].spans == "" and len(found) == len(texts) + 1


def test_known_addresses_teach_which_labelers_to_trust(spark):
    # Made-up contact details.
    hidden = "ask name (at) firm (dot) pl for more"
    texts = [hidden, "version 3 of look at the dot matrix", *[f"ask someone{i}@example.pl" for i in range(20)],
             *[f"mail someone{i} (at) example (dot) com" for i in range(5)]]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[0] == f"email:4:{hidden.index(' for')}" and found[1] == "" and found[22].startswith("email:5:")


def test_phone_numbers_in_one_or_two_groups(spark):
    # Made-up phone numbers.
    texts = ["call 0301234567", "phone 030 12345678 today", "tel (030) 1234567", "call 030 123 4567", "order 2019123456", "page 1234567"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [found[i] for i in range(6)] == ["phone:5:15", "phone:6:18", "phone:4:17", "phone:5:17", "", ""]


def test_firm_credentials_match_plain_regexes(spark):
    patterns = {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    # Made-up fragments of credentials.
    parts = ["token", "Secret", "api_key", "=", ": ", "'", "abc", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", " ", "é😀", "\n", "zz9"]
    texts = [re.sub("(?i:secret)(?=: token)", "x", text) for text in pieces_of_text(10, parts, 400)] + ODD_TEXTS
    for row in credentials.find_credentials(documents(spark, texts)).collect():
        text = texts[-1 if row.doc_id is None else row.doc_id] or ""
        order = list(patterns)
        spans = sorted(plain_spans(patterns, text), key=lambda s: (s[1], order.index(s[0])))
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in spans), text


def test_weak_secret_needs_both_parts(spark):
    # Made-up parts of a credential.
    weak, user, host = "Zx81kQp93LmN47vTz0Ab", "client_id=robot7", "https://api.example.com"
    far = " " * 600
    texts = [f"{user} {weak} {host}", f"{user} {weak}", f"{weak} {host}", f"{user}{far}{weak} {host}", *ODD_TEXTS]
    spans = {r.doc_id: r.spans for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert [spans[i] for i in range(4)] == ["linked:17:37", "", "", ""]


def test_quotes_become_conversations(spark):
    # Made-up chat turns.
    rows = [("t", 1, "a", "Shall we meet?\n\nAt noon?"), ("t", 2, "b", "> shall we  meet?\n\nYes."), ("t", 3, "c", "New subject"),
            ("t", 4, "a", "> > Shall we meet?\n> Yes.\nGood."), ("t", 5, "c", "> never written\nHm."), ("u", 1, "a", None)]
    messages = spark.createDataFrame([(*row, 0) for row in rows], "thread_id string, number long, role string, text string, level int")
    found = [(r.thread_id, r.opening, r.number, r.reply_to, r.depth, r.text, r.quoted) for r in quoted_threads.link_quotes(messages).collect()]
    assert found == [
        ("t", 1, 1, None, 0, "Shall we meet?\n\nAt noon?", 0), ("t", 1, 2, 1, 1, "Yes.", 1), ("t", 1, 4, 2, 2, "Good.", 2),
        ("t", 3, 3, None, 0, "New subject", 0), ("t", 5, 5, None, 0, "Hm.", 1), ("u", 1, 1, None, 0, "", 0)]
    assert quoted_threads.link_quotes(messages.limit(0)).count() == 0


def test_repeated_passage_links_to_its_latest_writer(spark):
    # Made-up chat turns.
    rows = [("t", 1, "Noon?"), ("t", 2, "> Noon?\nYes."), ("t", 3, "> Yes.\nBring tea?"), ("t", 4, "> Bring tea?\nYes."),
            ("t", 5, "> Yes.\nYes."), (None, 1, "Yes."), (None, 2, "> Yes."), ("t", None, "> Yes.")]
    messages = spark.createDataFrame([(*row, "a") for row in rows], "thread_id string, number long, text string, role string")
    found = {(r.thread_id, r.number): (r.opening, r.reply_to, r.depth) for r in quoted_threads.link_quotes(messages).collect()}
    assert found == {("t", 1): (1, None, 0), ("t", 2): (1, 1, 1), ("t", 3): (1, 2, 2), ("t", 4): (1, 3, 3), ("t", 5): (1, 4, 4),
                     (None, 1): (1, None, 0), (None, 2): (2, None, 0), ("t", None): (None, None, 0)}


def test_long_weak_secret(spark):
    # Made-up parts of a credential.
    weak = "Zx81kQp93LmN47vTz0Ab" * 5
    texts = [f"account=robot7 {weak}== https://api.example.com", f"account=robot7 {weak.lower()} https://api.example.com {weak}"]
    spans = {r.doc_id: r.spans for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert spans[0] == "linked:15:115" and spans[1] == "linked:140:240"


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["Who wrote  Faust?", "who wrote fausto", "xwho wrote faust", "who wrote faus", "我想问今天天气怎么样呢", *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, "Who wrote Faust"), (2, "今天天气怎么样"), (3, " "), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.item_chars) for r in benchmark_leaks.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 0, 15), (4, 2, 0, 7)}
    left = {r.doc_id for r in benchmark_leaks.drop_leaking_documents(documents(spark, texts), benchmark).collect()}
    assert not left & {0, 4} and {1, 2, 3} <= left


def test_every_language_is_learned(spark):
    random.seed(7)
    rows = [(i, "".join(random.choices([chr(0x4E00 + 5 * (i % 103) + j) for j in range(5)], k=60)), f"l{i % 103}") for i in range(103 * 8)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.languages) == 103 and all(model.predict(text)[0] == lang for _, text, lang in rows)
    weights = np.where(np.random.default_rng(1).random((language_id.FEATURES, 3)) < 0.1, 1.5, 0).astype(np.float32)
    features = np.array([5, 7, 7, 60_000, *range(200)], np.uint16)
    assert np.allclose(language_id.SparseTable(weights).total(features), language_id.DenseTable(weights).total(features))
