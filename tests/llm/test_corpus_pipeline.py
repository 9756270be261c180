"""Test that each pipeline stage removes only the content it targets. All text is synthetic."""

import corpus_pipeline
from shelfcast.llm.runtime import stage_to_parquet
from tests.llm.corpus import generate_text, table
from tests.support import to_records, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(-1, 60)


def write_corpus(spark, data_dir, texts, toxic_ids) -> str:
    rows = [
        (doc_id, text, "en", None, len(text or ""), "extra")
        for doc_id, text in texts.items()
    ]
    corpus_df = table(spark, f"{DOCUMENTS_SCHEMA}, removed_spans string", rows)
    corpus_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts],
    )
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {n: generate_text(100 + n, 80) for n in range(40)} | {
        40: generate_text(99, 6000),
        41: None,
    }
    toxic = {n: f"{generate_text(n, 40)} you stupid idiot, scum" for n in range(50, 58)}
    duplicates = {60: clean[0], 61: clean[40] + " appended", 62: ""}
    overlapping = {70: f"first:{PASSAGE}!", 71: f"second;{PASSAGE}?"}
    data_dir = write_corpus(
        spark, tmp_path, clean | toxic | duplicates | overlapping, toxic
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_schema = docs_df.schema
        docs_df = stage_to_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.schema == input_schema
        stage_outputs.append(dict(values(docs_df, "doc_id", "text", by=())))
    trimmed = {70: "first:!", 71: "second;?"}
    assert stage_outputs == [
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | trimmed,
    ]
    assert docs_df.filter(
        "NOT n_chars <=> length(text) OR removed_spans != 'extra'"
    ).isEmpty()
    assert set(values(pack_stage(spark, docs_df, data_dir), "doc_id", by=())) == {
        *clean,
        *trimmed,
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        to_records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, {})))
        == []
    )
