import pytest

from tessera.plans import documents as dp
from tests.oracle import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql,ordered", [
    (dp.english_documents_top10, dp.ENGLISH_DOCUMENTS_TOP10_SQL, True),
    (dp.event_value_histogram, dp.EVENT_VALUE_HISTOGRAM_SQL, False),
    (dp.document_phrase_search, dp.DOCUMENT_PHRASE_SEARCH_SQL, False),
    (dp.document_sloppy_search, dp.DOCUMENT_SLOPPY_SEARCH_SQL, False),
    (dp.document_label_rates, dp.DOCUMENT_LABEL_RATES_SQL, False),
    (dp.document_vector_top_k, dp.DOCUMENT_VECTOR_TOP_K_SQL, False),
], ids=["english_documents_top10", "event_value_histogram", "document_phrase_search", "document_sloppy_search",
        "document_label_rates", "document_vector_top_k"])
def test_matches_sql(spark, sf_small, duck, job, sql, ordered):
    got = job(spark, sf_small)
    if ordered:
        got = got.orderBy(got["score"].desc(), "doc_id")
    assert_same_rows(spark_rows(got), duck_rows(duck, sql), ordered=ordered)
