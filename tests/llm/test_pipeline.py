from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playcounts.llm import plans
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import collect_multiset, collect_rows

ORIGINAL, SPACED_OUT, EDITED, JUNK, REPEATED = range(10_000, 10_005)


@pytest.fixture(scope="module")
def planted_dir(samples, tmp_path_factory):
    """Return a sample directory with synthetic duplicates, junk text and edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("planted")
    sample_dir = samples / "sf0.01"
    documents = pq.read_table(sample_dir / "documents.parquet")
    text = generate_prose(5_000, "planted")
    injected_docs = [
        (ORIGINAL, text),
        (SPACED_OUT, text.replace(",", ", ")),
        (EDITED, text + " postscript"),
        (JUNK, generate_prose(300, "junk").replace(" ", "### ")),
        *[(REPEATED, generate_prose(400, "repeated"))] * 2,
        (None, generate_prose(500, "nameless")),
        *enumerate(EDGE_CASE_TEXTS, 20_000),
    ]
    extra_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(extra_rows, documents.schema)]
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(sample_dir / "labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir, tmp_path):
    documents_df = with_conflicting_columns(
        plans.read_table(spark, planted_dir, "documents")
    )
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], planted_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == documents_df.dtypes for df in results[:-1])

    results[-1] = results[-1].filter("start = 0")
    raw, filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id")) for df in results
    )
    assert raw > filtered > exact_deduped > near_deduped
    injected_ids = (ORIGINAL, SPACED_OUT, EDITED, JUNK, REPEATED, None)
    assert [filtered[doc_id] for doc_id in injected_ids] == [1, 1, 1, 0, 2, 1]
    assert [exact_deduped[doc_id] for doc_id in injected_ids] == [0, 1, 1, 0, 1, 1]
    assert [near_deduped[doc_id] for doc_id in injected_ids] == [0, 1, 0, 0, 1, 1]
    assert mixed.keys() < near_deduped.keys()
    assert set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_failed_run_resumes_and_produces_same_sequences(
    spark, samples, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("staged by the test")

    sample_dir = str(samples / "sf0.001")
    stages = corpus_pipeline.STAGES
    expected = collect_multiset(corpus_pipeline.run(spark, sample_dir))
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="staged"):
        corpus_pipeline.main([sample_dir, str(tmp_path)])
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([sample_dir, str(tmp_path)])
    assert (
        collect_multiset(spark.read.parquet(str(tmp_path / "packing")))
        == expected
        != Counter()
    )


def test_empty_input_returns_no_sequences(spark, samples, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(samples / "sf0.001" / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
