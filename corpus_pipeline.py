"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, lit, when

from shelfcast.llm import jobs, repeats, simhash, toxicity
from shelfcast.llm.runtime import stage_to_parquet, whole_row


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those it classifies as toxic."""
    model = toxicity.train_toxicity_model(docs, jobs.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from each text. Documents that become empty are retained."""
    input_df = docs.select(
        "doc_id", "text", whole_row(docs).withField("text", lit("")).alias("row")
    )
    deduped_df = repeats.remove_repeats(input_df, whole_characters=True)
    text = when(isnotnull("text"), col("kept_bytes").cast("string"))
    row = (
        col("row")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return jobs.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the layout of the sequences"
    )
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output_dir)
