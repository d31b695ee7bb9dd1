from __future__ import annotations

import corpus_pipeline
from tests.helpers import values
from tests.llm.corpus import documents, generate_text
from tillwire.sources import scratch
from tillwire.sources.scratch import checkpoint

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, folder, docs, labels) -> str:
    documents(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_filter_stage_drops_only_expected_documents(spark, tmp_path):
    # "zyxwort" is a synthetic toxic term.
    texts = {
        n: generate_text(80, n) + " zyxwort zyxwort" * (n >= 60) for n in range(81)
    }
    long_text = generate_text(30_000, 99)
    texts |= {
        100: None,
        101: "",
        102: "1 2 3",
        110: texts[1] + "\n",
        120: long_text,
        121: long_text + " end",
    }
    rows = [(n, text, "aa" if n % 7 else None, None, None) for n, text in texts.items()]
    folder = write_corpus(
        spark, tmp_path, [*rows, rows[2]], [(n, int(n >= 60)) for n in range(80)]
    )
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint(stage(spark, docs, folder))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        docs, dropped_ids[name] = filtered_df, [
            doc_id for (doc_id,) in values(docs.exceptAll(filtered_df), "doc_id")
        ]
    assert dropped_ids == {
        "toxicity": list(range(60, 81)),
        "language_id": [100, 101, 102],
        "exact_dedup": [1, 2],
        "simhash_near_dedup": [121],
    }
    assert values(
        corpus_pipeline.run(spark, folder).filter("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


def test_empty_corpus_returns_no_pieces_and_retains_only_final_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: f"{tmp_path}/shared")
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
    assert len(list((tmp_path / "shared").iterdir())) == 1
