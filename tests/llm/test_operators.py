"""The corpus operators on small invented rows, against brute force or an exact round trip."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import (byte_bpe, decontamination, kneser_ney, language_crf, order_minhash, quotes, repeated_passages,
                         simhash, token_counts, warc)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [(1, "Hello  world,\n\n it's 12 o'clock \t"), (2, None), (3, ""), (4, "   x  y "), (4, "   x  y "),
       (None, "naïve <|endoftext|> test"), (5, "long " * 30_000), (6, "!!! ... \x1c \x00 é́")]


@pytest.fixture()
def odd_texts(spark):
    """Made-up rows; `ids`, `n_tokens` and `fingerprint` clash with names that operators add."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns(
        {"ids": F.lit("x"), "n_tokens": F.lit("y"), "fingerprint": F.lit("z")})


def test_encoding_equals_the_library_and_decodes_back(spark, odd_texts):
    import tiktoken
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.encode(odd_texts, "text", ranks).withColumn("back", byte_bpe.decode(spark, F.col("ids"), ranks))
    got = sorted((str(r.doc_id), r.ids, bytes(r.back)) for r in out.collect())
    assert got == sorted((str(k), library.encode_ordinary(t or ""), (t or "").encode()) for k, t in ODD)
    assert byte_bpe.encode(odd_texts.where("false"), "text", ranks).count() == 0


def test_token_counts_equal_the_library(odd_texts):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    got = sorted((str(r.doc_id), r.n_tokens) for r in token_counts.count_tokens(odd_texts, "text", path).collect())
    assert got == sorted((str(k), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in ODD)
    with pytest.raises(ValueError):
        token_counts.count_tokens(odd_texts, "text", f"{TOKENIZERS}/byte_bpe_50k.json")


def _draw(seed: int, documents: int, words: int, vocabulary: int) -> list[str]:
    numbers = np.random.default_rng(seed).integers(0, vocabulary, (documents, words))
    return [" ".join(f"w{n}" for n in row) for row in numbers]


def test_shared_passages_equal_brute_force(spark):
    texts = _draw(1, 12, 150, 500)
    texts[3] = texts[0][:300] + " cut " + texts[1][100:520]
    texts[4] = texts[2]
    rows = [*enumerate(texts), (99, None), (98, ""), (None, texts[0]), (97, "same " * 200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    split = {k: (t or "").split() for k, t in rows if k is not None}
    owners = {}
    for k, words in split.items():
        for i in range(len(words) - 49):
            owners.setdefault(tuple(words[i:i + 50]), set()).add(k)
    want = {(k, p) for k, words in split.items() for i in range(len(words) - 49)
            if len(owners[tuple(words[i:i + 50])]) > 1 for p in range(i, i + 50)}
    found = repeated_passages.repeated_passages(df, "doc_id", "text").collect()
    assert {(r.doc_id, p) for r in found for p in range(r.start_word, r.end_word)} == want and want
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(df, "doc_id", "text").collect()}
    assert left[4] == "" and left[2] == texts[2] and left[99] is None and "cut" in left[3].split()


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40, dtype=np.int64)
    flips = [int(b) ^ sum(1 << int(x) for x in rng.choice(62, rng.integers(0, 7), replace=False)) for b in base for _ in range(5)]
    prints = sorted({int(b) for b in base} | set(flips) | {0, -1, -8})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "p long")).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        return {frozenset(k for k, v in root.items() if v == r) for r in set(root.values())}
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_near_copies_of_odd_texts(odd_texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_texts, "doc_id", "text").collect()}
    assert got[2].fingerprint == got[3].fingerprint == "0" * 16 and got[3].component_id == 2
    assert simhash.near_duplicates(odd_texts.where("false"), "doc_id", "text").count() == 0


def test_archives_round_trip(spark, workdir):
    same = "<p>same</p>" * 200
    pages = [(1, "http://a.example/é", same), (2, None, same), (3, "http://b.example", "short"), (4, "x", "short"), (5, "y", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{workdir}/w", "page_id", "url", "html", "2024-03-01T00:00:00Z")
    records = warc.read_archives(spark, f"{workdir}/w")
    got = {r.record_id[11:]: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.resolve_revisits(records).collect()}
    assert got == {"1": ("revisit", len(same), "urn:record:2"), "2": ("response", len(same), None),
                   "3": ("response", 5, None), "4": ("response", 5, None), "5": ("response", 0, None)}
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == {same.encode(), b"short", b""}


def test_damaged_record_is_refused():
    record = warc._record("urn:record:1", "u", "2024-03-01T00:00:00Z", b"body", bytes(20), None) + b"\0"
    with pytest.raises(ValueError):  # the digest is made up
        warc.parse_record(next(warc._members(memoryview(record))))


def test_reworded_benchmark_item(spark):
    item = "Tom has 12 apples and gives 5 kg of apples to his friend Mary, so Tom keeps 12 minus the rest today."
    docs = [(1, f"Well. {item} Bye."), (2, "Now " + item.replace("12", "31").replace("Mary", "Anna")),
            (3, "Now " + item.replace("12", "31", 1)), (4, None), (5, ""), (1, f"Well. {item} Bye.")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([(9, item), (9, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 9, False), (2, 9, True)}


def _leaks(spark, docs, items):
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, r.item_id, r.changed) for r in found.collect()}


def test_benchmark_item_with_a_word_more_or_less(spark):
    """Invented item; the middle word is doubled, removed or, for the name, replaced by two."""
    words = _draw(8, 1, 38, 10_000)[0].replace("w", "v").translate(str.maketrans("0123456789", "abcdefghij")).split()
    item, named = " ".join(words), " ".join([*words[:19], "Mary", *words[20:]])
    docs = [(1, " ".join([*words[:19], "more", *words[19:]])), (2, " ".join(words[:19] + words[20:])),
            (3, "so " + named.replace("Mary", "Mary Ann")), (4, " ".join(words[:19]))]
    assert _leaks(spark, docs, [(7, item), (8, named)]) >= {(1, 7, False), (2, 7, False), (3, 8, False)}
    assert not {d for d, *_ in _leaks(spark, docs, [(7, item), (8, named)])} & {4}


def test_benchmark_items_without_a_usable_window(spark):
    """Invented items: a short one, one mostly of numbers, and one of numbers only."""
    items = [(1, "Who wrote the book Emma?"), (2, "Add 1 2 3 4 5 6 7 8 9 now"), (3, "17 18"), (4, ""), (5, "?")]
    docs = [(1, "Tell me: who wrote the book Anna? Bye"), (2, "add 1 2 3 4 5 6 7 8 9 now"), (3, "add 1 2 3 4 5 6 7 8 9 then"),
            (4, "is 17 18"), (5, "is 18 19"), (6, "who wrote the book")]
    assert _leaks(spark, docs, items) == {(1, 1, True), (2, 2, False), (4, 3, False)}


def test_verbatim_item_beside_an_inconsistent_copy(spark):
    item = "Tom has 12 apples and gives 5 kg of apples to his friend Mary, so Tom keeps 12 minus the rest today."
    wrong, between = item.replace("12", "31", 1), " ".join(_draw(9, 1, 60, 100))
    docs = [(1, f"{item} {between} {wrong}"), (2, f"{wrong} {between} {item}"), (3, f"{item} {wrong}"), (4, f"{wrong} {between} {wrong}")]
    assert _leaks(spark, docs, [(9, item)]) == {(1, 9, False), (2, 9, False), (3, 9, False)}


def test_languages_of_mixed_text(spark):
    texts = [(" ".join(w + end for w in t.split()), name) for end, name in (("ing", "aa"), ("ção", "bb")) for t in _draw(5, 30, 40, 99)]
    model = language_crf.fit(texts)
    found = language_crf._label(model, ["w5ing w7ing w8ção w9ing", "x1ção", None, "", "12 !!", "½ ① Ⅷ"])
    assert [f[0] for f in found] == ["aa", "bb", "und", "und", "und", "und"] and all(0 <= f[1] <= 1 for f in found)


def test_many_languages_share_the_sample(spark, monkeypatch):
    """Invented labels; each language keeps an equal number of rows."""
    monkeypatch.setattr(language_crf, "MAX_SAMPLE", 60)
    taken = []
    monkeypatch.setattr(language_crf, "fit", taken.extend)
    rows = [(i, f"text {i}", f"l{i % 30}") for i in range(600)] + [(999, "one", "rare"), (None, None, "l1"), (1000, "x", None)]
    language_crf.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    counts = [sum(label == name for _, label in taken) for name in {label for _, label in taken}]
    assert len(counts) == 31 and set(counts) == {1}


def test_text_in_three_languages_is_kept(spark):
    """Invented languages, told apart by the endings of their words."""
    endings = {"aa": "ing", "bb": "ção", "cc": "ött"}
    rows = [(100 * k + i, " ".join(w + end for w in t.split()), name)
            for k, (name, end) in enumerate(endings.items()) for i, t in enumerate(_draw(6, 30, 40, 99))]
    mixed = " ".join(f"w{n}{end}" for end in endings.values() for n in range(20))
    docs = spark.createDataFrame([*rows, (900, mixed, None), (901, "12 !!", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").select("doc_id").collect()}
    assert kept == {r[0] for r in rows} | {900}


def test_bigram_model_is_a_distribution(spark):
    texts = spark.createDataFrame([("a b a c",), ("b a",), (None,), ("a b",)], "text string")
    model = kneser_ney.train(texts)
    assert (model.tokens, model.distinct) == (12, 4)
    ask = spark.createDataFrame([(t,) for t in ("", "a", "b", "c", "zzz", None)], "text string")
    out = ask.select(kneser_ney.score(spark, F.col("text"), model).alias("s")).select("s.*").collect()
    assert [r.n_known for r in out] == [1, 2, 2, 2, 1, 1] and all(r.score < 0 for r in out)
    assert out[4].score < out[1].score and out[0].score == out[5].score


def test_fingerprints_follow_order(spark):
    text = " ".join(_draw(4, 1, 300, 1000))
    words = text.split()
    rows = [(1, text), (1, text), (None, text), (2, " ".join(words[:290] + ["new"])), (3, " ".join(reversed(words))), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = order_minhash.order_minhash(df, ["id"], "text").collect()
    by_id = {r.id: r.fingerprint for r in got}
    assert len(got) == len(rows) and by_id[None] == by_id[1] and by_id[4] == by_id[5]
    pairs = spark.createDataFrame([(by_id[1], by_id[i]) for i in (1, 2, 3)], "a string, b string")
    same, edited, turned = (r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and edited > 0.7 and turned < 0.1


def test_quoted_replies_form_conversations(spark):
    """Invented messages; the first text is sent twice."""
    rows = [(1, "Hi all"), (2, "Hi all"), (3, "Yes?\n> Hi all"), (4, "Fine.\n> Yes?\n> > Hi  ALL!"), (5, "Lost\n> unknown"), (6, None), (None, "x")]
    got = {r.id: (r.parent_id, r.conversation_id, r.depth, r.text)
           for r in quotes.link_quotes(spark.createDataFrame(rows, "id long, body string"), "id", "body").collect()}
    assert got == {1: (None, 1, 0, "Hi all"), 2: (None, 2, 0, "Hi all"), 3: (2, 2, 1, "Yes?"), 4: (3, 2, 2, "Fine."),
                   5: (None, 5, 0, "Lost"), 6: (None, 6, 0, ""), None: (None, None, 0, "x")}


def test_partly_quoted_replies_find_their_message(spark):
    """Invented messages: one paragraph quoted, the nested quote left out, and a nested quote that decides."""
    rows = [(1, "Hi all"), (2, "First part.\n\nSecond part.\n> Hi all"), (3, "Agreed\n> second part"), (4, "Yes?\n> Hi all"),
            (5, "Fine.\n> Yes?"), (6, "Other"), (7, "Yes?\n> Other"), (8, "Well\n> Yes?\n> > Hi all"), (9, "So\n> Yes?\n> > lost")]
    got = {r.id: r.parent_id for r in quotes.link_quotes(spark.createDataFrame(rows, "id long, body string"), "id", "body").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: 1, 5: 4, 6: None, 7: 6, 8: 4, 9: 7}


def test_fingerprints_of_short_texts_follow_order(spark):
    """Swapping the halves of a short text leaves its k-mers but not their order; a new last word changes 3 of 50 k-mers."""
    words = _draw(9, 30, 50, 100_000)
    swapped = [" ".join(w.split()[25:] + w.split()[:25]) for w in words]
    edited = [" ".join([*w.split()[:-1], "new"]) for w in words]
    rows = [(f"{kind}{i}", t) for kind, texts in (("a", words), ("b", swapped), ("c", edited)) for i, t in enumerate(texts)]
    prints = {r.id: r.fingerprint for r in order_minhash.order_minhash(
        spark.createDataFrame(rows, "id string, text string"), ["id"], "text").collect()}
    pairs = spark.createDataFrame([tuple(prints[f"{k}{i}"] for k in "abc") for i in range(30)], "a string, b string, c string")
    turned, near = pairs.select(*(F.avg(order_minhash.likeness(F.col("a"), F.col(c))) for c in "bc")).first()
    assert turned < 0.6 < 0.7 < near
