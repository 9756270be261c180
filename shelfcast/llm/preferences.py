"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, with a loss mask marking the tokens to train on. Turns use ChatML:

    <|im_start|>role\\ntext<|im_end|>\\n
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from shelfcast.cluster import broadcast_if_small
from shelfcast.llm.byte_bpe import RANKS_FILE, ByteBpeEncoder, parse_ranks
from shelfcast.llm.columnar import (
    flatten_lists,
    concat_adjacent_lists,
    lengths_of,
    iter_chunk_slices,
    to_list_array,
)
from shelfcast.llm.runtime import (
    cache_per_worker,
    read_tokenizer_file,
    stage_to_parquet,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLES = ("assistant",)
TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    ranks_file: str = RANKS_FILE,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair two (`conv_id`, `turn`, `role`, `text`) tables by conversation and render them as ChatML.

    Returns `conv_id`, `part`, the `prompt_turns` count, the `prompt`, `chosen` and `rejected`
    texts, their token ids, and a loss mask for each completion. The mask is true for the text and
    end token of turns in `trained_roles`. The start and end special tokens use the two ids after
    the vocabulary's last, so input text cannot inject them.

    - Turns are compared by number, role and text. Identical conversations are entirely prompt. A
      conversation missing from one side has an empty prompt and an empty completion on that side.
    - A null role or text is treated as empty and a null turn as -1. Rows with a null `conv_id` are
      dropped.
    - Duplicate rows count once. Distinct messages of the same turn are ordered by role and text.
    - Text is never truncated. A conversation is one row with `part` 0, unless its turn numbers
      reach `turns_per_row`. It is then split into several parts, to be concatenated in order.
    - Other columns are ignored, and empty inputs produce no rows.
    """
    turns = _to_message_structs(chosen, "chosen").unionByName(
        _to_message_structs(rejected, "rejected"), allowMissingColumns=True
    )
    turns = turns.withColumn("part", expr(f"turn DIV {turns_per_row:d}"))
    pairs = _pair_conversations(turns).join(
        broadcast_if_small(_find_divergent_parts(turns)), "conv_id", "left"
    )

    turn_matches = array_append(
        zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(
        array_position(turn_matches, False) - 1
    )
    sections = pairs.withColumn("shared", prefix_length.cast("int")).selectExpr(
        "conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt",
        *(f"slice({side}, shared + 1, size({side})) AS {side}" for side in _SIDES),
    )
    ranks_bytes = read_tokenizer_file(ranks_file)
    roles = list(trained_roles)
    template = cache_per_worker(
        chosen.sparkSession, lambda: _ChatTemplate(parse_ranks(ranks_bytes), roles)
    )
    id_type = sections.schema["conv_id"].dataType.simpleString()
    text_schema = "prompt_turns int, prompt string, chosen string, rejected string"
    return sections.mapInArrow(
        partial(_render_batches, template),
        f"conv_id {id_type}, part long, {text_schema}, {_TOKENS_SCHEMA}",
    )


def _to_message_structs(turns: DataFrame, side: str) -> DataFrame:
    """Pack each turn into a struct column named after `side`."""
    turn = coalesce(col("turn").cast("long"), lit(-1)).alias("turn")
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    message = struct(turn, *string_cols).alias(side)
    return turns.filter(isnotnull("conv_id")).select("conv_id", turn, message)


def _pair_conversations(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted messages per conversation and part. This is the only large shuffle."""
    message_aggs = (sort_array(collect_set(side)).alias(side) for side in _SIDES)
    return turns.groupBy("conv_id", "part").agg(*message_aggs)


def _find_divergent_parts(turns: DataFrame) -> DataFrame:
    """Return the first part in which the two sides differ, for each multi-part conversation."""
    multipart_ids = stage_to_parquet(
        turns.filter("part != 0").select("conv_id").distinct(), "long-conversations"
    )
    if multipart_ids.isEmpty():
        return multipart_ids.withColumn("fork", lit(0))
    pairs = _pair_conversations(
        turns.join(broadcast_if_small(multipart_ids), "conv_id", "left_semi")
    )
    divergent_parts = (
        pairs.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    return stage_to_parquet(divergent_parts, "forks")


def _render_batches(
    template, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = {name: template().text(batch[name]) for name in ("prompt", *_SIDES)}
        for chunk in iter_chunk_slices(sum(map(lengths_of, texts.values()))):
            columns = {name: batch[name][chunk] for name in ("conv_id", "part")}
            columns["prompt_turns"] = lengths_of(batch["prompt"][chunk])
            columns |= {name: rendered[chunk] for name, rendered in texts.items()}
            columns["prompt_ids"], _ = template().tokens(batch["prompt"][chunk])
            for side in _SIDES:
                ids, mask = template().tokens(batch[side][chunk])
                columns |= {f"{side}_ids": ids, f"{side}_mask": mask}
            yield pa.record_batch(columns)


class _ChatTemplate:
    """Renders message lists as ChatML text, or as token ids with a loss mask."""

    def __init__(self, ranks: dict[bytes, int], trained_roles: list[str]):
        self._encoder = ByteBpeEncoder(ranks)
        self._trained_roles = pa.array(trained_roles, pa.string())
        self._start_id = max(ranks.values()) + 1
        self._newline_id = ranks[b"\n"]

    def text(self, conversations: pa.Array) -> pa.Array:
        messages, offsets = flatten_lists(conversations)
        role = messages.field("role")
        text = messages.field("text")
        turns = pc.binary_join_element_wise(
            TURN_START, role, "\n", text, TURN_END, "\n", ""
        )
        return pc.binary_join(to_list_array(turns, offsets), "")

    def tokens(self, conversations: pa.Array) -> tuple[pa.Array, pa.Array]:
        messages, offsets = flatten_lists(conversations)
        num_messages = len(messages)
        role, text = (
            self._encoder.encode(messages.field(name)) for name in ("role", "text")
        )
        start, end, newline = (
            to_list_array(
                np.full(num_messages, token_id, np.int32), np.arange(num_messages + 1)
            )
            for token_id in (self._start_id, self._start_id + 1, self._newline_id)
        )
        layout = [start, role, newline, text, end, newline]
        layout_mask = [0, 0, 0, 1, 1, 0]
        segment_order = (
            np.arange(len(layout) * num_messages)
            .reshape(len(layout), num_messages)
            .T.ravel()
        )
        segments = pa.concat_arrays(layout).take(segment_order)
        is_trained_role = pc.is_in(messages.field("role"), self._trained_roles)
        segment_mask = np.outer(
            is_trained_role.to_numpy(zero_copy_only=False), layout_mask
        ).astype(bool)
        ids = concat_adjacent_lists(segments, len(layout) * offsets)
        return ids, to_list_array(
            np.repeat(segment_mask.ravel(), lengths_of(segments)),
            ids.offsets.to_numpy(),
        )
