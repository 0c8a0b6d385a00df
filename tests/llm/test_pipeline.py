import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricewright.sources.scratch import materialize
from tests.llm import brute_force


@pytest.fixture(scope="module")
def planted(
    sample_texts, sample_labels, tmp_path_factory
) -> tuple[str, dict[int, str]]:
    """Write labelled samples and synthetic cases; return the directory and the expected text of each retained case."""
    labelled = {doc_id: sample_texts[doc_id] for doc_id in sample_labels.doc_id}
    good_texts = [
        labelled[doc_id] for doc_id in sample_labels.query("quality == 1").doc_id
    ]
    long_texts = [
        text
        for text in good_texts
        if len(text) > 3000
        and not brute_force.rule_spans(text, brute_force.SECRET_RULES)
    ]
    first, second, third = (" ".join(text.split()[::-1]) for text in long_texts[:3])
    # The password is a dummy value.
    cases = [
        first,
        first + "\n",
        second,
        second + " and more",
        third + ' password = "made-up-1"',
        "BUY!! NOW!! " * 50,
    ]
    texts = labelled | dict(enumerate(cases, 10**6))
    data_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        data_dir / "documents.parquet",
    )
    sample_labels.to_parquet(data_dir / "labels.parquet")
    return str(data_dir), {
        10**6 + 1: first + "\n",
        10**6 + 2: second,
        10**6 + 4: third + ' password = "[SECRET]"',
    }


def test_packed_sequences_reflect_all_pipeline_stages(
    spark, planted, sample_labels, tokenizer
):
    data_dir, expected = planted
    segments = sorted(
        (
            doc_id,
            start,
            np.frombuffer(row.input_ids, "<u4")[offset : offset + length].tolist(),
        )
        for row in corpus_pipeline.run(spark, data_dir).collect()
        for doc_id, start, length, _, offset in row.segments
    )
    ids_by_doc: dict[int, list[int]] = {}
    for doc_id, _, segment_ids in segments:
        ids_by_doc.setdefault(doc_id, []).extend(segment_ids)
    assert {
        doc_id: tokenizer.decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
        if doc_id >= 10**6
    } == expected
    retention_rate = (
        sample_labels.doc_id.isin(ids_by_doc).groupby(sample_labels.quality).mean()
    )
    assert retention_rate[0] < 0.05 and retention_rate[1] > 0.9


@pytest.mark.parametrize("table", ["awkward", "no_documents"])
def test_stages_preserve_schema_on_edge_case_and_empty_input(
    spark, planted, request, table
):
    docs = input_df = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, planted[0]))
    assert docs.isEmpty() == input_df.isEmpty()
