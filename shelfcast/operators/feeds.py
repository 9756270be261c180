"""Mapping of regional feeds to a standard typed schema, and detection of invalid values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from shelfcast.functions.dates import parse_date
from shelfcast.functions.numbers import to_number
from shelfcast.functions.text import is_bad_label, is_blank, strip_text
from shelfcast.schemas import (
    MEASURE_COLUMNS,
    LABEL_COLUMNS,
    MAPPED_COLUMNS,
    require_columns,
)
from shelfcast.settings import FeedLayout

Feeds = Mapping[FeedLayout, DataFrame]

LINEAGE_COLUMNS = ("row_id", "source_file", "received_at")


def standardise_feed(
    raw_df: DataFrame, layout: FeedLayout, extra_numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Standardise one feed as in `union_sources`, also parsing its `extra_numeric_columns`."""
    parsed_df = parse_cells(
        _select_mapped_columns(raw_df, layout, extra_numeric_columns), [layout]
    )
    return parsed_df.withColumns(
        {name: to_number(col(name)) for name in extra_numeric_columns}
    )


def union_sources(feeds: Feeds) -> DataFrame:
    """Union all feeds into the standard schema, one row per input row. Supports streaming.

    Besides the lineage columns, each row has `typed`, a struct of the unparsed mapped values, and
    `raw_cells`, a map of all raw values by header. Spark prunes both unless they are selected.
    """
    if len({layout.region for layout in feeds}) < len(feeds):
        raise ValueError(
            "Each region needs its own feed, as row numbers only order one feed"
        )
    unioned_df = reduce(
        DataFrame.unionByName,
        (_select_mapped_columns(raw_df, layout) for layout, raw_df in feeds.items()),
    )
    return parse_cells(unioned_df, list(feeds))


def parse_cells(df: DataFrame, layouts: Sequence[FeedLayout]) -> DataFrame:
    """Trim and parse the standard string columns, using the date pattern of each row's `region`."""
    region, date = col("region"), lit(None)
    for layout in layouts:
        parsed_date = parse_date(col("date"), layout.date_pattern)
        date = when(region == layout.region, parsed_date).otherwise(date)
    text_columns = {name: strip_text(col(name)) for name in ("sku", *LABEL_COLUMNS)}
    numeric_columns = {name: to_number(col(name)) for name in MEASURE_COLUMNS}
    return df.withColumns({"date": date, **text_columns, **numeric_columns})


def is_missing_key() -> Column:
    """Return a condition that is true for standardised rows with a blank SKU or a null date."""
    return is_blank(col("sku")) | col("date").isNull()


def rejected_rows(
    df: DataFrame, lineage_columns: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Return rows with a missing key for quarantine, with the rejection reason and raw values."""
    reason = concat_ws(
        " and ",
        when(is_blank(col("sku")), "no sku"),
        when(col("date").isNull(), "no valid date"),
    )
    rejected_df = df.filter(is_missing_key())
    return rejected_df.select(
        "region", *lineage_columns, "sku", reason.alias("reason"), "raw_cells"
    )


def find_cell_defects(df: DataFrame) -> DataFrame:
    """Return one row per missing, placeholder or unparseable value in the standardised rows."""
    text_checks = {"sku": is_blank, "product_name": is_blank, "category": is_bad_label}
    defect_flags = {
        f"bad_{field}": text_checks.get(field, isnull)(col(field))
        for field in MAPPED_COLUMNS
    }

    def build_defect_struct(field: str) -> Column:
        raw_value = col(f"typed.{field}")
        defect = when(is_blank(strip_text(raw_value)), "missing")
        defect = defect.otherwise(
            "placeholder" if field == "category" else "unparseable"
        )
        return when(
            col(f"bad_{field}"),
            struct(
                lit(field).alias("field"),
                defect.alias("defect"),
                raw_value.alias("raw_value"),
            ),
        )

    defects = when(
        greatest(*defect_flags), array(*map(build_defect_struct, MAPPED_COLUMNS))
    )
    return (
        df.withColumns({**defect_flags, "row_rejected": is_missing_key()})
        .select("region", "row_id", "source_file", "row_rejected", inline(defects))
        .filter("field IS NOT NULL")
        .select(
            "region",
            "row_id",
            "field",
            "source_file",
            "defect",
            "raw_value",
            "row_rejected",
        )
    )


def _select_mapped_columns(
    raw_df: DataFrame, layout: FeedLayout, extra_columns: Sequence[str] = ()
) -> DataFrame:
    require_columns(
        raw_df.columns,
        (*LINEAGE_COLUMNS, *layout.columns.values(), *extra_columns),
        layout.table,
    )
    columns_by_header = {
        name.lower(): col(f"`{name}`").cast("string")
        for name in raw_df.columns
        if name.lower() not in LINEAGE_COLUMNS
    }
    mapped_columns = [
        columns_by_header[layout.columns[name]].alias(name) for name in MAPPED_COLUMNS
    ]
    return raw_df.select(
        lit(layout.region).alias("region"),
        *LINEAGE_COLUMNS,
        *mapped_columns,
        *extra_columns,
        lit(layout.currency).alias("currency"),
        struct(*mapped_columns).alias("typed"),
        map_from_arrays(
            lit(list(columns_by_header)), array(*columns_by_header.values())
        ).alias("raw_cells"),
    )
