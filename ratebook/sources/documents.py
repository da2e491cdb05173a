"""Read rate documents of any size as rows of JSON text: files, segments, references and chunks.

Spark's JSON reader needs a whole document to fit in one task's memory. Here, tasks only split the text
into small pieces for Spark to parse. The first pass handles small documents. If needed, a second pass
reads large documents in parallel as byte ranges, then assigns each piece its position in the file.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    last,
    lit,
    map_contains_key,
    min_by,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from ratebook.concurrency import default_task_count
from ratebook.schemas import STRING, struct
from ratebook.scratch import materialize, create_scratch_folder
from ratebook.sources.byte_ranges import split_json_files, repartition_by_block
from ratebook.sources.document_tasks import (
    LOCATION,
    NO_SEGMENTS_ERROR,
    PIECE_SCHEMA,
    REFERENCES,
    SEGMENTS,
    DocumentSplitter,
)
from ratebook.sources.json_pieces import CONTINUED
from ratebook.sources.stage import flat_map_in_arrow, list_files

CHUNK_SIZE = 1000
PART_BYTES = 16 << 20

DOCUMENT_FILE_SCHEMA = StructType([*struct(data_file=STRING), *LOCATION])


@dataclass(frozen=True)
class Documents:
    """A set of documents split into pieces.

    `files` has one row per document: data_file, header (its scalar fields as JSON), outline and error.
    The error is null if the document is a single complete JSON object with an `in_network` array.
    Only these valid documents have segments, references and chunks.
    """

    files: DataFrame
    pieces: DataFrame
    chunk_size: int

    @property
    def readable(self) -> DataFrame:
        """The rows of `files` without an error."""
        return self.files.filter(col("error").isNull())

    @property
    def segments(self) -> DataFrame:
        """One row per segment: data_file, segment_idx, scalars, outline, and its child arrays' counts and text_size."""
        return self._select(
            SEGMENTS,
            "element",
            "segment_idx",
            "scalars",
            "outline",
            "counts",
            "text_size",
        )

    @property
    def references(self) -> DataFrame:
        """One row per top-level provider reference: data_file, seq_no and provider_reference (JSON text)."""
        return self._select(
            REFERENCES, "element", "seq_no", col("outline").alias("provider_reference")
        )

    @property
    def chunks(self) -> DataFrame:
        """One row per chunk: data_file, segment_idx, segment_type, chunk_no, elements (JSON array), segment scalars."""
        return self._select(
            SEGMENTS,
            "chunk",
            "segment_idx",
            "segment_type",
            "chunk_no",
            "elements",
            "scalars",
        )

    def without(self, excluded_files: DataFrame) -> "Documents":
        """Return the documents whose data_file is not in `excluded_files`."""
        files, pieces = (
            df.join(excluded_files, "data_file", "left_anti")
            for df in (self.files, self.pieces)
        )
        return replace(self, files=files, pieces=pieces)

    def _select(
        self, section: str, kind: str, position_alias: str, *columns: Column | str
    ) -> DataFrame:
        matching_pieces = self.pieces.filter(
            (col("section") == section) & (col("kind") == kind)
        )
        return matching_pieces.select(
            "data_file", col("position").alias(position_alias), *columns
        )


def list_documents(spark: SparkSession, stage: str) -> DataFrame:
    """List staged files as input for `read_documents`, using each path relative to `stage` as its data_file."""
    return (
        list_files(spark, stage)
        .withColumnRenamed("relative_path", "data_file")
        .select(DOCUMENT_FILE_SCHEMA.names)
    )


def read_documents(
    files: DataFrame, chunk_size: int = CHUNK_SIZE, part_bytes: int = PART_BYTES
) -> Documents:
    """Read the uncompressed and gzipped documents in `files` (unique data_file, path, size_bytes, modified_at).

    Files larger than `part_bytes` are read in parallel. Gzip is not splittable, so a single task
    first decompresses each large gzipped file to scratch storage.
    """
    splitter = DocumentSplitter(
        chunk_size, part_bytes, create_scratch_folder(files.sparkSession, "documents")
    )
    repartitioned = files.select(DOCUMENT_FILE_SCHEMA.names).repartition(
        default_task_count(files.sparkSession), "data_file"
    )
    return _parse_documents(repartitioned, splitter.begin_file, splitter)


def read_document_bodies(
    bodies: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    part_bytes: int = PART_BYTES,
    with_chunks: bool = True,
) -> Documents:
    """Read documents from a DataFrame with a unique data_file and a `body` column.

    Chunks make up nearly all of the text. If `with_chunks` is false, they are validated and counted, then dropped.
    """
    splitter = DocumentSplitter(
        chunk_size,
        part_bytes,
        create_scratch_folder(bodies.sparkSession, "documents"),
        with_chunks,
    )
    return _parse_documents(
        bodies.select("data_file", "body"), splitter.begin_body, splitter
    )


def _parse_documents(
    inputs: DataFrame,
    first_pass: Callable[..., Iterable[dict]],
    splitter: DocumentSplitter,
) -> Documents:
    pieces = materialize(flat_map_in_arrow(inputs, first_pass, PIECE_SCHEMA))
    summaries = pieces.filter(col("kind") == "part")
    files = summaries.select(
        "data_file", col("scalars").alias("header"), "outline", "error"
    )
    deferred_files = pieces.filter(col("kind") == "large").select(
        "data_file", "location.*"
    )
    if deferred_files.count():
        large_files, large_file_pieces = _read_large_documents(deferred_files, splitter)
        files = files.unionByName(large_files)
        pieces = pieces.unionByName(large_file_pieces)
    return Documents(files, pieces, splitter.chunk_size)


def _read_large_documents(
    deferred_files: DataFrame, splitter: DocumentSplitter
) -> tuple[DataFrame, DataFrame]:
    """Run the second pass and return (files, pieces). A document's pieces are kept only if all its parts are valid."""
    gzip_ranges = deferred_files.filter("gzipped").withColumns(
        {"start": lit(0), "stop": col("size_bytes")}
    )
    ranges = split_json_files(
        deferred_files.filter(~col("gzipped")), splitter.part_bytes
    ).unionByName(gzip_ranges)
    repartitioned = repartition_by_block(
        ranges.drop("gzipped"), "start", splitter.part_bytes
    )
    pieces = materialize(
        flat_map_in_arrow(repartitioned, splitter.cut_range, PIECE_SCHEMA)
    )

    parts = pieces.filter(col("kind") == "part")
    first_error = min_by("error", when(col("error").isNotNull(), col("part")))
    has_segments = bool_or(map_contains_key("counts", SEGMENTS))
    files = materialize(
        parts.groupBy("data_file").agg(
            _merge_json_objects("scalars").alias("header"),
            _merge_json_objects("outline").alias("outline"),
            coalesce(first_error, when(~has_segments, NO_SEGMENTS_ERROR)).alias(
                "error"
            ),
        )
    )
    valid_parts = parts.join(
        files.filter(col("error").isNull()), "data_file", "left_semi"
    )
    return files, _to_file_positions(
        _backfill_segment_attributes(pieces, splitter.part_bytes), valid_parts
    ).select(PIECE_SCHEMA.names)


def _merge_json_objects(column: str) -> Column:
    """Build an aggregate that merges the JSON objects of a file's parts in order. Nearly all of them are empty."""
    members = expr(f"substr({column}, 2, length({column}) - 2)")
    part_members = collect_list(
        when(members != "", F.struct("part", members.alias("members")))
    )
    return concat(
        lit("{"), array_join(array_sort(part_members)["members"], ","), lit("}")
    )


def _backfill_segment_attributes(pieces: DataFrame, buffer_limit: int) -> DataFrame:
    """Backfill scalars on the chunks of oversized segments, which were emitted before the scalars were known.

    Chunks of an array overridden by a duplicate key are dropped. Oversized segments are rare, so their chunks
    can stay distributed across the tasks that read them.
    """
    segment_keys = ["data_file", "part", "section", "position"]
    oversized = pieces.filter(col("text_size") > buffer_limit)
    segment_attributes = materialize(
        oversized.select(
            *segment_keys, F.struct("scalars", "final_members").alias("late")
        )
    )
    is_replaced = array_contains("late.final_members", col("member_no")).eqNullSafe(
        False
    )
    enriched = pieces.join(segment_attributes, segment_keys, "left").filter(
        ~is_replaced
    )
    return enriched.withColumn("scalars", coalesce("scalars", "late.scalars"))


def _to_file_positions(pieces: DataFrame, parts: DataFrame) -> DataFrame:
    """Convert part-relative positions to file-relative positions, and resolve the names of continued arrays."""
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_parts = (
        Window.partitionBy("data_file").orderBy("part").rowsBetween(*frame_bounds)
    )
    open_array = last(nullif("section", lit(CONTINUED)), ignorenulls=True).over(
        preceding_parts
    )
    is_continued = col("section") == CONTINUED
    preceding_slices = (
        Window.partitionBy("data_file", "array")
        .orderBy("part", ~is_continued)
        .rowsBetween(*frame_bounds)
    )
    position_offsets = (
        parts.withColumn("left_open", open_array)
        .select(
            "data_file",
            "part",
            "left_open",
            explode("counts").alias("section", "length"),
        )
        .withColumn(
            "array", when(is_continued, col("left_open")).otherwise(col("section"))
        )
        .withColumn("shift", coalesce(F.sum("length").over(preceding_slices), lit(0)))
    )
    joined = pieces.join(
        materialize(position_offsets), ["data_file", "part", "section"]
    )
    return joined.withColumns(
        {"section": col("array"), "position": col("position") + col("shift")}
    )
