"""Jobs that run each operator on a data directory's tables, replacing large outputs with checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from shelfcast.llm import (
    approximate_search,
    byte_bpe,
    exact_search,
    packing,
    repeats,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)

# Holds out a third of the documents for evaluation. Their labels are never used for training.
IS_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning token counts and checksums of ids and bytes."""
    return byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr("octet_length(id_bytes) DIV 4").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    pieces = packing.tokenize_and_split(documents).withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(pieces.drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as the search can find."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(documents, training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        expr(IS_HELD_OUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, and checksum the remainder."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and in unigram tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return counts.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by integer inner product for vectors with ids divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_search.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl's URL rules to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find the 20 nearest neighbours of those with ids divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = approximate_search.build_index(vectors)
    return approximate_search.search_index(
        index, vectors.filter("vec_id % 20 = 0"), k=20
    )
