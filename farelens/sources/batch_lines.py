"""Read CSV batch files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import aggregate, over, project
from farelens.operators.joins import join_group_summary, pin
from farelens.sources.scratch import materialize

# Spark part files in the same directory form one batch, so use the directory as their source path.
_SOURCE_PATH_EXPR = (
    r"regexp_replace(file_path, r'/part-[0-9]+-[^/]*c[0-9]+\.[^/]*$', '')"
)
_FILE_NAME_EXPR = "if(origin = file_path, substring_index(origin, '/', -1), substring_index(origin, '/', -2))"
_BATCH_ID_EXPR = f"""coalesce(
    try_cast(replace(regexp_extract({_FILE_NAME_EXPR}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]+)[^0-9]*$'), '-') AS BIGINT),
    raise_error(concat('There is no batch number in the name of ', origin))
)"""


def read_batch_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` as rows of ``batch_id``, ``line_no`` and ``line_text``.

    The batch ID is the last number or date in the file name. An export's part files form one batch with one header, and
    take their ID from the name of their directory or its parent. Unrelated files with the same batch ID are rejected.

    Large files are read in parallel splits. Lines are numbered per split, then offset by the cumulative line count.
    """
    raw_lines = spark.read.text(input_dir, recursiveFileLookup=True)
    lines = project(
        raw_lines,
        "_metadata.file_path",
        line_text="value",
        piece="_metadata.file_block_start",
    )
    lines = materialize(project(lines, "*", place="monotonically_increasing_id()"))
    splits = aggregate(
        lines,
        "file_path",
        "piece",
        size="count(*)",
        first_place="min(place)",
        origin=_SOURCE_PATH_EXPR,
    )
    splits = materialize(project(splits, "*", batch_id=_BATCH_ID_EXPR))
    _require_unique_batch_ids(splits)

    batch_window = over(["batch_id"], "file_path, piece")
    splits = project(
        splits, "*", extra_header=f"int(piece = 0 AND row_number() {batch_window} > 1)"
    )
    splits = pin(
        project(
            splits, "*", lines_before=f"sum(size - extra_header) {batch_window} - size"
        )
    )
    lines_with_offsets = join_group_summary(
        lines, splits, ["file_path", "piece"], "size"
    ).filter("place >= first_place + extra_header")
    return project(
        lines_with_offsets,
        "batch_id",
        "lines_before + place - first_place + 1 AS line_no",
        "line_text",
    )


def _require_unique_batch_ids(splits: DataFrame) -> None:
    source_paths = aggregate(
        splits, "batch_id", one="min(origin)", another="max(origin)"
    )
    if conflict := source_paths.filter("one <> another").first():
        raise ValueError(
            f"{conflict.one} and {conflict.another} both have the batch number {conflict.batch_id}."
        )
