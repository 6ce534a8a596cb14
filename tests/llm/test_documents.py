"""Document operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, mixing, packing, passages, prefix_hash, quality_classifier
from tessera.llm import quality_rules, recurrent_lm, simhash, texts, token_files

# Invented texts: nulls, empty and blank ones, copies, a very long one, odd characters.
PASSAGE = "the quick brown fox jumps over the lazy dog and then rests in the warm sun for a while. "
TEXTS = [None, "", " \n\t ", "one", PASSAGE, PASSAGE, "Before it. " + PASSAGE + "After it.",
         "é" * 40 + " ñandú… naïve café, it's 12,3!", "a b " * 3000, PASSAGE.replace("lazy", "tired"),
         "  two  spaces\n\nand <|endoftext|> inside ", "x" * 200, PASSAGE * 3]
SCHEMA = "doc_id long, text string, source string, fingerprint string, chunk int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["a", None, "b"][i % 3], "clash", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, PASSAGE, None, None, None)],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return texts.tokenizer_file(name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = texts.TextEncoder.of(_tokenizer(name))
    for text in filter(None, TEXTS):
        assert encoder.encode(text).tolist() == encoder.whole(text)


def test_packed_ids_round_trip():
    dice = np.random.default_rng(1)
    for ids in (np.empty(0, np.uint32), np.array([7], np.uint32),
                dice.integers(0, 50_000, 1000).astype(np.uint32),
                np.array([5] * 500 + [2**32 - 1], np.uint32)):
        read = token_files.read_shard(token_files.write_shard([ids, ids[:3]]))
        assert [x.tolist() for x in read] == [ids.tolist(), ids[:3].tolist()]


def test_token_table_round_trip(spark, docs, none, scratch):
    path = _tokenizer("word_bpe_49k.json")
    encoder = texts.TextEncoder.of(path)
    for table, name in ((docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "some"),
                        (none, "none")):
        token_files.write_token_table(table, "doc_id", "text", f"{scratch}/{name}",
                                      tokenizer=path, end_id=2)
        start = 0
        for row in token_files.read_token_table(spark, f"{scratch}/{name}").orderBy("id").collect():
            ids = [*encoder.encode(TEXTS[row["id"]]).tolist(), 2]
            assert (row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, ids)
            start += len(ids)


def test_packing_keeps_every_token_once_without_padding(docs, none):
    path = _tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, "doc_id", "text", tokenizer=path, length=64,
                                  open_windows=4).collect()
    filled: Counter = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())
    encoder = texts.TextEncoder.of(path)
    expected = sum(len(encoder.encode(r["text"])) + 1 for r in docs.collect())
    assert sum(filled.values()) == expected
    assert packing.pack_documents(none, "doc_id", "text", tokenizer=path).count() == 0


def test_simhash_classes_match_all_pairs(docs, none):
    rows = simhash.near_duplicate_classes(docs, "doc_id", "text").collect()
    assert len(rows) == docs.count()
    prints = {r["id"]: r["fingerprint"] for r in rows if r["id"] is not None}
    for i, text in enumerate(TEXTS):
        assert prints[i] == simhash.simhash(texts.words_of(text))
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                    label[a] = min(label[a], label[b])
    assert {r["id"]: r["component_id"] for r in rows if r["id"] is not None} == label
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))
    assert simhash.near_duplicate_classes(none, "doc_id", "text").count() == 0


def test_every_close_pair_of_fingerprints_is_linked(spark):
    dice = np.random.default_rng(2)
    base = dice.integers(-2**62, 2**62, 40).tolist()
    near = [b ^ sum(1 << int(i) for i in dice.choice(60, k % 4 + 1, replace=False))
            for k, b in enumerate(base)]
    rows = spark.createDataFrame([(x,) for x in base + near], "fingerprint long")
    found = {frozenset(r) for r in simhash.linked_pairs(rows, 3).collect()}
    assert found == {frozenset(p) for k, p in enumerate(zip(base, near, strict=True)) if k % 4 < 3}


@pytest.mark.parametrize("common", [passages.COMMON, 1])
def test_repeated_passages_match_a_plain_search(docs, none, common):
    stripped, names = passages.strip_repeats(docs, "doc_id", "text", common=common)
    data = [(10**9 if r["doc_id"] is None else r["doc_id"], (r["text"] or "").encode())
            for r in docs.collect()]
    first: dict = {}
    for doc, text in sorted(data):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    for row in stripped.collect():
        doc = 10**9 if row["doc_id"] is None else row["doc_id"]
        text = (row["text"] or "").encode()
        gone = {i + k for i in range(len(text) - 49) if first[text[i:i + 50]] < doc for k in range(50)}
        assert row[names["kept"]] == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row[names["n_bytes"]], row[names["n_removed"]]) == (len(text), len(gone))
        assert row[names["n_spans"]] == sum(i - 1 not in gone for i in gone)
    assert passages.remove_repeated_passages(none, "doc_id", "text").count() == 0
    assert passages.remove_repeated_passages(docs, "doc_id", "text").columns == docs.columns


def test_rows_with_equal_ids_keep_their_own_cuts(spark):
    # Invented texts; one chunk holds them all.
    rows = [(1, PASSAGE), (None, "Before it. " + PASSAGE), (None, "z" * 20), (None, "0123456789" * 12),
            (5, PASSAGE + "After."), (5, "y")]
    stripped, names = passages.strip_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    left = {r["text"]: r[names["kept"]].decode() for r in stripped.collect()}
    assert left == {text: text.replace(PASSAGE, "") if doc != 1 else text for doc, text in rows}


def test_intervals_share_prefixes_of_the_wanted_length():
    text = np.array([*b"abracadabra abracadabra", 0]) + 0
    numbers = passages.shared_intervals(text, 6)
    ring = [bytes(np.roll(text, -i)[:6].astype(np.uint8)) for i in range(len(text))]
    for i in range(len(text)):
        for j in range(len(text)):
            assert (numbers[i] == numbers[j]) == (ring[i] == ring[j])


def test_prefix_hashes_answer_span_questions():
    a, b = (prefix_hash.PrefixHashes(prefix_hash.code_points(t)) for t in ("xxabcdefgh", "abcdefzz"))
    assert a.span(2, 6) == b.span(0, 6) != a.span(1, 6)
    assert a.common_extension(2, b, 0) == 6
    prints = {t: prefix_hash.fingerprint(t) for t in TEXTS}
    assert len(set(prints.values())) == len({t or "" for t in TEXTS})
    assert prefix_hash.likeness(prints[PASSAGE], prints[PASSAGE]) == 1
    assert prefix_hash.likeness(prints[PASSAGE], prints[TEXTS[9]]) > 0.4
    assert prefix_hash.likeness(prints[PASSAGE], prints["x" * 200]) < 0.1


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"]
           for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    assert got == pytest.approx({"a": 20, "b": 295 / 3, None: 590 / 3})


def test_mix_comes_near_its_targets_and_repeats(spark, docs, none):
    rows = spark.createDataFrame([(i, f"s{i % 3 // 2}", i % 17) for i in range(3000)],
                                 "doc_id long, source string, size long")
    mix = lambda: mixing.mix_sources(rows, "doc_id", "source", F.col("size"), weights=[1, 2], share=1.2)
    sums = mix().groupBy("source").agg(F.sum(F.expr("size * copies")).alias("taken"),
                                       F.first("target").alias("target"), F.max("copies").alias("most"))
    for row in sums.collect():
        assert abs(row["taken"] - row["target"]) <= 17 and row["most"] <= 2
    assert sorted(mix().collect()) == sorted(mix().collect())
    words = F.regexp_count("text", F.lit(texts.WORD_PATTERN))
    assert mixing.mix_sources(docs, "doc_id", "source", words, weights=[1]).count() == docs.count()
    assert mixing.mix_sources(none, "doc_id", "source", words, weights=[1]).count() == 0
    assert mixing.repeat_documents(docs, "doc_id", "text", "source", weights=[1]).columns == docs.columns


def test_rule_counts_match_plain_python(docs, none):
    trusted = docs.where("doc_id = 6").select("doc_id")
    rows = quality_rules.judge_documents(docs, "doc_id", "text", trusted)
    for row in rows.where("id is not null").collect():
        text = TEXTS[row["id"]] or ""
        words = text.split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                    for k in range(8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(map(len, words))
    assert quality_rules.judge_documents(none, "doc_id", "text", trusted).count() == 0


def test_repeated_rows_score_like_single_ones(spark):
    # Invented texts; ids 1 and null occur more than once.
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (None, PASSAGE), (None, "buy now " * 30),
            (3, "buy now " * 30), (4, "a plain text of trust")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge_documents(table, "doc_id", "text", table.where("doc_id = 4"))
    scores = {}
    for row in judged.collect():
        scores.setdefault(row["n_words"], []).append(row["ngram_score"])
    assert sorted(map(len, scores.values())) == [1, 2, 4]
    assert all(score == pytest.approx(same[0]) for same in scores.values() for score in same)


def test_quality_and_language_are_learned(spark, docs):
    good = [(i, f"This is a plain sentence number {i}, and it says a little. " * 3, 1, "en") for i in range(60)]
    bad = [(100 + i, f"### $$$ {i} ||| %%% BUY!! " * 9, 0, "xx") for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int, lang string")
    scores = quality_classifier.classify_quality(rows, "doc_id", "text", rows, F.col("quality"),
                                                 learn_from=F.col("doc_id") % 3 != 1)
    assert all((r["score"] >= 0.5) == (r["id"] < 100) for r in scores.collect())
    assert quality_classifier.classify_quality(
        docs, "doc_id", "text", rows.where("false"), F.col("quality")).where("score = 0.5").count() == docs.count()
    french = [(200 + i, f"le chat est sur la table et il mange du pain {i}", 1, "fr") for i in range(20)]
    known = spark.createDataFrame(good + french, rows.schema)
    model = language.learn_languages(known, "text", F.col("lang"))
    assert max(model.shares("la table est le chat"), key=model.shares("la table est le chat").get) == "fr"
    mixed = model.shares("le chat est sur la table et il mange du pain. " * 4
                         + "This is a plain sentence and it says a little. " * 4)
    assert set(mixed) == {"en", "fr"}
    blank = language.identify_languages(docs, "doc_id", "text", model).where("id < 3").collect()
    assert {(r["language"], r["score"]) for r in blank} == {("und", 0.0)}


def test_network_gradients_match_differences():
    network = recurrent_lm.GatedNetwork(5)
    network.parameters = [p.astype(np.float64) for p in network.parameters]
    dice = np.random.default_rng(3)
    read, wanted = dice.integers(0, 5, (2, 4, 3))
    weight, state = np.ones((4, 3)), np.zeros((3, recurrent_lm.HIDDEN))

    def loss():
        now, total = state, 0.0
        for words, right in zip(read, wanted, strict=True):
            now, _ = network.step(words, now)
            total -= network.log_chances(now)[np.arange(3), right].sum()
        return total / weight.sum()

    gradients, _ = network.gradients(read, wanted, weight, state)
    for p, g in zip(network.parameters, gradients, strict=True):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        p[at] += 1e-5
        above = loss()
        p[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(g[at], rel=1e-4)
        p[at] += 1e-5


def test_language_model_counts_every_token(docs):
    rows = recurrent_lm.score_documents(docs, "doc_id", "text", F.col("doc_id") % 2 == 0,
                                        known_words=5).where("id is not null").collect()
    taught = Counter()
    for r in docs.where("doc_id % 2 = 0").collect():
        taught.update([*texts.words_of(r["text"]), b"\n"])
    total = sum(taught.values())
    for row in rows:
        words = [*texts.words_of(TEXTS[row["id"]]), b"\n"]
        base = sum(np.log10((taught[w] + 0.1) / (total + 0.1 * (len(taught) + 1))) for w in words)
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(w in taught for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert np.isfinite(row["score"])


def test_network_learns_from_every_document_once(docs):
    classes = recurrent_lm.word_classes(recurrent_lm.count_words(docs, "text"))
    network = recurrent_lm.train_network(docs, "doc_id", "text", classes)
    assert network.words_learned == sum(len(texts.words_of(r["text"])) + 1 for r in docs.collect())
