"""Validate the queries on the sample tables against reference SQL, known results and held-out labels."""

import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlemill.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.samples import collect_sorted_rows

SQL_BY_QUERY = {
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.url_verdicts: queries_sql.VERDICTS_BY_URL_RULES,
    queries.resampled_documents: queries_sql.RESAMPLED_DOCUMENTS,
    queries.vector_clusters: queries_sql.VECTOR_CLUSTERS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


def test_toxicity_has_high_f1_on_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        run_sql("FROM labels", data_dir).to_pandas()
    )
    assert (
        2
        * (held_out.predicted * held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.9
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    by_source = mix.merge(
        run_sql("SELECT doc_id, source FROM documents", data_dir).to_pandas()
    ).groupby("source")
    targets = by_source.target.first()
    sizes = by_source["size"].sum()
    assert (
        targets.sum() == pytest.approx(1.5 * sizes.sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert by_source.taken.sum().tolist() == pytest.approx(targets.tolist(), rel=0.005)
    target_per_weight = targets / np.resize(queries.SOURCE_WEIGHTS, len(targets))
    assert (
        np.isclose(target_per_weight, target_per_weight.max()) | (targets == 2 * sizes)
    ).all()


def test_packed_pieces_match_tokenizer_output(spark, tiny_data_dir, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = run_sql("FROM documents", tiny_data_dir).to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, tiny_data_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert (
        sum(map(len, tokens_by_doc.values()))
        == pieces.length.sum()
        > 0.98 * 1024 * pieces.sequence_id.nunique()
    )


def test_predicted_languages_match_url_paths_and_document_labels(spark, data_dir):
    """Each sample page's URL path contains its true language. The operator does not read the path."""
    predictions = queries.languages(spark, data_dir).toPandas()
    pages = predictions[predictions.page_id.notna()]
    url_langs = pages.url.str.split("/").str[3]
    assert (pages.lang == url_langs).mean() > 0.98 and (
        pages.text_lang == url_langs
    ).mean() > 0.95
    docs = (
        run_sql("SELECT doc_id, lang AS given FROM documents", data_dir)
        .to_pandas()
        .merge(predictions, "left")
    )
    assert (docs.lang == docs.given).mean() > 0.98


def test_main_text_matches_article_element(spark, data_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            page_html.partition("<article>")[2].partition("</article>")[0],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in run_sql("FROM pages", data_dir).to_pylist()
    }
    assert (
        dict(
            collect_sorted_rows(queries.main_texts(spark, data_dir), "page_id", "text")
        )
        == expected
    )


def test_duplicate_documents_have_the_same_fingerprint(spark, tiny_data_dir):
    docs = run_sql("FROM documents", tiny_data_dir).to_pandas()
    fingerprints = (
        queries.document_fingerprints(spark, tiny_data_dir).toPandas().merge(docs)
    )
    assert (
        len(fingerprints) == len(docs)
        and (fingerprints.groupby("text").fingerprint.nunique() == 1).all()
    )
    assert fingerprints.fingerprint.nunique() > 0.9 * docs.text.nunique()
