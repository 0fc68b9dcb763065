"""End-to-end corpus pipeline tests. All documents are synthetic, including the toxic ones."""

from collections import Counter
from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.runtime import materialize_as_table
from tests.llm.samples import make_df, random_text
from tests.samples import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer_file):
    rng = Random(0)
    texts = {doc_id: random_text(rng, rng.randint(60, 90)) for doc_id in range(60)}
    toxic_texts = {
        doc_id: f"{random_text(rng, 30)} you stupid idiot" for doc_id in range(60, 70)
    }
    texts[3], unique_line = "\n".join(
        random_text(rng, 30) for _ in range(4)
    ), random_text(rng, 30)
    edge_cases = {
        70: texts[0],
        71: f"{unique_line}\n{texts[1]}",
        72: f"{texts[2]} edited",
        75: f"{texts[3]} edited",
    }
    edge_cases |= {
        73: None,
        74: "",
        None: "No id.",
        76: "\n".join(random_text(rng, 50) for _ in range(3000)),
    }
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2] if doc_id else None, None)
        for doc_id, text in (texts | toxic_texts | edge_cases).items()
    ]
    make_df(spark, [(0, 0), (60, 1), (None, None)], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = make_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    expected = texts | edge_cases
    assert dict(stage_outputs["toxicity"]) == expected
    del expected[70], expected[75]
    expected[71] = unique_line
    assert dict(stage_outputs["line_dedup"]) == expected
    del expected[72]
    assert Counter(stage_outputs["near_duplicates"]) == Counter(expected.items())
    copy_counts = Counter(stage_outputs["mixing"])
    assert set(copy_counts) <= set(expected.items()) and max(copy_counts.values()) == 2

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokens_per_copy = Counter()
    for chunk in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect():
        tokens_per_copy[chunk.doc_id, chunk.row_id] += chunk.length
    packed_copy_counts = Counter(
        (doc_id, length) for (doc_id, _), length in tokens_per_copy.items()
    )
    assert packed_copy_counts == {
        (doc_id, len(tokenizer.encode(text or "").ids) + 1): count
        for (doc_id, text), count in copy_counts.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        make_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
