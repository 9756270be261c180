"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   leading and trailing   ",
    "It's they're we've I'm you'll he'd 'S",
    "tabs\tand\r\nbreaks \n  \x0b\x0c then\x1c separators\x85 and\u00a0 wide\u3000 spaces\u2028 ",
    "naïve café é ǰ J\u030c ΟΔΥΣΣΕΥΣ İstanbul 漢字かな 👩‍👩‍👧 \U0010ffff\x00",
    "3.14159 1,000,000 ½ ٣٤ a|b | c| |d",
    "<|endoftext|> inside <|startoftext|>text",
]


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, in at most three partitions."""
    return table(spark, "doc_id long, text string", enumerate(texts)).coalesce(3)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random words. Different seeds give different word sequences."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren sto vu ne pa dri gel wä çi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
