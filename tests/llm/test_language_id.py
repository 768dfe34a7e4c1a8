"""Language profiles: hand-worked counts and accuracy on documents kept from learning."""

import numpy as np

from tessera.llm import language_id as li
from tessera.llm.words import hashes, tokens


def test_ngram_counts_by_hand():
    grams, counts = li.ngram_counts("Ab, ab!")

    def pack(*chars):
        codes = [ord(c) if c != "_" else 0 for c in chars]
        head = {1: [0x1FFFFE, 0], 2: [0x1FFFFF], 3: []}[len(chars)]
        out = 0
        for c in head + codes:
            out = out << 21 | c
        return out

    want = {pack(*g): n for g, n in [("a", 2), ("b", 2), ("_a", 2), ("ab", 2), ("b_", 2), ("_ab", 2), ("ab_", 2)]}
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == want


def test_distance_by_hand():
    assert li.distance(np.array([7, 8, 9]), np.array([9, 8, 5])) == 3 + 0 + 2


def test_held_out_accuracy(spark, sf_small):
    got = li.document_languages(spark, sf_small).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").toPandas().set_index("doc_id")
    kept = got[got.held_out]
    assert 0.1 < len(kept) / len(docs) < 0.3
    assert (kept.lang_pred == docs.lang[kept.index]).mean() > 0.98
    assert got.score.between(0, 1).all()


def test_odd_rows(spark):
    docs = [(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (None, "und der Hut", None),
            (3, None, "en"), (4, "", "en"), (5, "12 345 !?", "de"), (7, "the hat " * 50_000, None), (7, "the hat", None)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, found string")
    kept = li.drop_unidentified(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 7, 7]
    assert li.drop_unidentified(frame.limit(0)).count() == 0


def test_token_hashes_tell_words_apart():
    codes, starts, ends, _ = tokens("ab cd, ab--\U0001f600")
    h = hashes(codes, starts, ends)
    assert ["ab cd, ab--\U0001f600"[a:b] for a, b in zip(starts, ends, strict=True)] == ["ab", "cd", ",", "ab", "--\U0001f600"]
    assert h[0] == h[3] and len(set(h.tolist())) == 4
    assert len(tokens("")[1]) == 0


def test_texts_stay_when_nothing_was_learned(spark):
    docs = [(1, "some words"), (2, None), (3, "12 - 34"), (4, "\u0416"), (5, "")]
    frame = spark.createDataFrame([(*d, None) for d in docs], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in li.drop_unidentified(frame).collect()) == [1, 4]


def test_choice_matches_all_distances():
    """The language is that of the least distance, each computed over plain lists."""
    texts = {"en": "the cat sat on the mat and then the other", "de": "der Hund und die Katze sind im Haus und",
             "fr": "le chat est dans la maison avec les autres"}
    profiles = {lang: li.ranked(*li.ngram_counts(text), 60) for lang, text in texts.items()}

    def out_of_place(text, lang):
        profile = profiles[lang].tolist()
        return sum(abs(i - profile.index(g)) if g in profile else len(profile)
                   for i, g in enumerate(li.ranked(*li.ngram_counts(text), 60).tolist()))

    for text in ("the dog and the house", "die Maus im Haus", "la souris dans la maison", "xyz", "der the le"):
        distances = sorted((out_of_place(text, lang), lang) for lang in texts)
        lang, score, _ = li.identify(text, profiles, 60)
        assert lang == distances[0][1]
        assert score == distances[1][0] / (distances[0][0] + distances[1][0])


def test_foreign_texts_go_and_missing_labels_are_filled(spark):
    russian = "съешь ещё этих мягких булок да выпей чаю"
    docs = [(1, "the cat and the hat on the mat", "en"), (2, "der Hund und die Katze im Haus", "de"),
            (3, "the hat and the cat", None), (4, russian, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in li.drop_unidentified(frame).collect()} == {1: "en", 2: "de", 3: "en"}


def test_counts_do_not_depend_on_what_is_held(monkeypatch):
    import pyarrow as pa

    batch = pa.record_batch({"lang": ["a", "b"] * 10, "text": [f"word {'x' * i}" for i in range(20)]})

    def total():
        counts = {}
        for part in li._count_batches(iter([batch])):
            for row in part.to_pylist():
                counts[row["lang"], row["gram"]] = counts.get((row["lang"], row["gram"]), 0) + row["n"]
        return counts

    whole = total()
    monkeypatch.setattr(li, "GRAMS_HELD", 30)
    assert total() == whole


def test_each_text_is_identified_once(spark, capsys):
    frame = spark.createDataFrame([(1, "the cat and the hat", "en")], "doc_id long, text string, lang string")
    li.drop_unidentified(frame).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
