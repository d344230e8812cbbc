"""Jobs that ingest the raw archive into a validated table or compact it into fewer, larger files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from obsflow.functions.parsing import is_header
from obsflow.operators.observations import validate_lines
from obsflow.sources.archive import small_file_packing, read_lines, replace_text_files
from obsflow.sources.files import require_no_path_overlap
from obsflow.sources.tables import replace_table

OBSERVATIONS = "observations"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("file_name", "line", "reason")
UNKNOWN_YEAR = "unknown"


@dataclass(frozen=True)
class IngestResult:
    """The valid observations and quarantined lines written by an ingest run."""

    observations: DataFrame
    quarantine: DataFrame


def run_ingest(
    spark: SparkSession, input_path: str, output_folder: str, *, regroup: bool = False
) -> IngestResult:
    """Load raw files into ``output=observations/year=YYYY`` and ``output=quarantine`` under the folder.

    One scan and one commit make both outputs, so every line lands in exactly one, and a rerun replaces
    both. Per-year files need no shuffle. Set ``regroup`` for input in which each file mixes many years,
    or every task will write a small file for every year.
    """
    require_no_path_overlap(spark, input_path, output_folder)
    partition_cols = {
        "output": when(col("reason").isNull(), OBSERVATIONS).otherwise(QUARANTINE),
        "year": F.year("obs_date"),
    }
    validated_df = validate_lines(read_lines(spark, input_path)).withColumns(
        partition_cols
    )
    if regroup:
        validated_df = validated_df.hint("rebalance", *partition_cols)
    stored_df = replace_table(
        validated_df, output_folder, partition_by=list(partition_cols)
    )
    return IngestResult(
        observations=stored_df.filter(col("output") == OBSERVATIONS).drop(
            "output", *QUARANTINE_COLUMNS
        ),
        quarantine=stored_df.filter(col("output") == QUARANTINE).select(
            *QUARANTINE_COLUMNS
        ),
    )


def run_compaction(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Compact raw files into text files under ``year_label=YYYY``, and read them back for per-partition statistics.

    Only headers and empty lines are dropped. Lines without a four-digit year go to the ``unknown`` partition.
    """
    require_no_path_overlap(spark, input_path, output_folder)
    line = col("line")
    year = nullif(regexp_extract(line, r"^[^,]*+,(\d{4})", 1), lit(""))
    data_lines = read_lines(spark, input_path).filter((line != "") & ~is_header(line))
    labelled_lines = data_lines.select(
        line, coalesce(year, lit(UNKNOWN_YEAR)).alias("year_label")
    )
    with small_file_packing(spark):
        compacted_df = replace_text_files(labelled_lines, output_folder, "year_label")
    return compacted_df.groupBy("year_label").agg(
        count("*").alias("line_count"),
        count_distinct(substring_index(line, ",", 1)).alias("stations"),
        F.sum(length(line)).alias("characters"),
    )
