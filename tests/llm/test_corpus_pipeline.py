"""Tests that each pipeline stage removes the injected content it targets and leaves everything else unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from encore.llm.bpe import BytePairTokenizer
from tests.llm.documents import collect_by_id, random_text
from tests.llm.test_toxicity import remark

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_words": pa.string(),
    }
)


def write_corpus(data_dir, texts: dict) -> str:
    data_dir.mkdir()
    documents = [
        {"doc_id": doc_id, "text": text, "n_words": "unrelated"}
        for doc_id, text in texts.items()
    ]
    labels = {
        "doc_id": range(150),
        "toxic": [int(doc_id % 5 == 0) for doc_id in range(150)],
    }
    pq.write_table(
        pa.Table.from_pylist(documents + documents[1:2], CORPUS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(9, 20)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {seed: remark(seed) for seed in range(200)} | {
        300: random_text(1, 3000),
        301: random_text(2, 80),
        302: None,
        None: "x",
    }
    injected_texts = {
        400: random_text(1, 3000) + " more",
        401: f"{random_text(3, 70)}\n{random_text(2, 60)} end",
        402: random_text(1, 55),
        403: f"{random_text(4, 40)} {random_text(9, 20)}",
    }
    tokens_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path / "in", texts | injected_texts),
        str(tmp_path / "out"),
    )

    expected_ids = {*texts, *injected_texts}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 200, 5)), {400}, {402}, {403}]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        expected_ids -= dropped_ids
        assert stage_df.columns == CORPUS_SCHEMA.names
        assert {row.doc_id for row in stage_df.collect()} == expected_ids, stage_name
    texts[401] = f"{random_text(3, 70)}\nend"
    assert collect_by_id(stage_df, "text", "n_words") == {
        doc_id: (texts[doc_id], "unrelated") for doc_id in expected_ids
    }
    assert collect_by_id(stage_df, "n_chars")[401] == (len(texts[401]),)
    decoded = collect_by_id(BytePairTokenizer(spark).decode(tokens_df), "decoded")
    assert decoded == {doc_id: (texts[doc_id] or "",) for doc_id in expected_ids}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path / "in", {})).collect() == []
