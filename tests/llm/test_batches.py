import pyarrow as pa

from candlemill.llm.batches import SLICE_BYTES, text_slices, configure_arrow_batch_size


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * (SLICE_BYTES - 1), None, "x" * 3 * SLICE_BYTES, "", "y"])
    assert list(text_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert not list(text_slices(texts[:0]))


def test_configure_arrow_batch_size_limits_bytes_per_batch(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes_df.collect()) * 100_000 < 1.2 * SLICE_BYTES
