"""Texts of millions of characters, and characters that operators must not mistake."""

from __future__ import annotations

from tessera.llm import language, passages, quality_rules

# Invented texts.
SHARED = "Une phrase répétée, assez longue pour être reconnue partout où elle revient. "


def test_no_window_is_taken_for_another_in_a_very_long_text(spark):
    n = 1_500_000
    rows = [(1, " ".join(map(str, range(n)))), (2, "a b c " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = {r["id"]: r for r in quality_rules.judge_documents(docs, "doc_id", "text", docs).collect()}
    assert (judged[1]["n_words"], judged[1]["n_repeat_words"]) == (n, 0)
    assert judged[2]["n_repeat_words"] == 12


def test_only_a_bounded_sample_of_trusted_documents_is_read(spark):
    rows = [(i, f"good words number {i % 7} here " * 8) for i in range(50)] + [(99, "bad stuff " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = {r["id"]: r["ngram_score"] for r in quality_rules.judge_documents(
        docs, "doc_id", "text", docs.where("doc_id < 50"), sample=5).collect()}
    assert all(judged[i] > judged[99] for i in range(50))


def test_replacement_characters_survive_and_cut_characters_go(spark):
    rows = [(1, SHARED), (2, "é� " + SHARED + "�"), (3, "ñ" * 40), (4, "ñ" * 25 + "ò" * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in
            passages.remove_repeated_passages(docs, "doc_id", "text").collect()}
    # The lead byte of ò is that of ñ, so the repeated run ends inside the first ò.
    assert left[2].startswith("é�") and left[2].endswith("�")
    assert len(left[2]) < 6 and left[4] == "òò"


def test_small_letters_below_a_grave_are_letters():
    model = language.LanguageModel(["en"], language.np.full((language.BUCKETS, 1), 1e-4))
    for text in ("ª", "µ", "1 º"):
        assert model.shares(text) == {"en": 1.0}
    assert model.shares("12 ³ !") == {}
