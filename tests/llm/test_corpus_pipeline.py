"""All stages in a row, on documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(i):
    """Texts made up for the test, with few words in common."""
    return " ".join(f"the{chr(97 + (i * 7 + j) % 26)}{chr(97 + (i * j) % 26)} and" for j in range(40)) + f" end {i * i}"


DOCS = [(i, sentence(i), "en" if i % 5 else None, f"s{i % 2}") for i in range(1, 60)]
DOCS += [(100, sentence(1).upper(), "en", "s0"), (101, sentence(2) + " ", "en", "s0"), (102, None, "en", "s0"),
         (103, "", "en", None), (104, "123 456", None, "s1"), (None, sentence(77), None, None), (3, sentence(3), "en", "s1"),
         (105, "ещё одна строка на другом языке, которую здесь никто не знает", None, "s1")]


def write(spark, folder, docs):
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")


def test_stages_and_resuming(spark, tmp_path, monkeypatch):
    write(spark, tmp_path, DOCS)
    rows = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.lang for r in rows} == {"en"}
    texts = {byte_bpe.decode_ids(r.tokens, byte_bpe.read_ranks()).decode() for r in rows}
    assert texts <= {t for _, t, *_ in DOCS if t}
    assert not {r.doc_id for r in rows} & {1, 102, 103, 104, 105}  # a copy of the first text has a larger id
    assert all(len(np.frombuffer(r.tokens, "<u4")) for r in rows)

    def fails(*_):
        raise AssertionError("finished stages are not run again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, fails) for name, _ in corpus_pipeline.STAGES])
    again = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


@pytest.mark.parametrize("docs", [[], [(None, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, docs):
    write(spark, tmp_path, docs)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
