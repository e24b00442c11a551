"""Line-level deduplication: remove repeated runs of lines using only DataFrame functions.

Documents are encoded as sequences of line ids, and a suffix array over them groups the occurrences
of each run. An interval whose adjacent suffixes share an `n`-line prefix contains every occurrence
of one `n`-line run; all but the earliest are removed. Texts are shuffled once, to be rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.corpus import (
    document_key,
    join_to_texts,
    merge_overlapping_spans,
    input_column,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.prefix_doubling import (
    compute_adjacent_lcp,
    suffix_array,
    with_sort_key,
)
from landfall.llm.steps import (
    with_global_row_number,
    materialize_with_cleanup,
    materialize,
)


def remove_duplicate_line_runs(
    documents: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Remove each run of whole lines that also starts at an earlier position in the corpus.

    Positions are ordered by document id, then line number. A run of any length qualifies if it
    contains a non-blank line, so blank lines are only removed as part of such a run. Callers can
    also require at least `min_lines` lines and `min_chars` characters, including line terminators.
    The first occurrence of a line is always kept.

    Replaces `text` and adds `n_lines` (the original line count) and `removed_runs` (the maximal
    removed runs as zero-based line ranges, `start` inclusive and `stop` exclusive). Null texts stay
    null. Null ids sort first, and a hash of the text breaks ties between equal ids. Rows with the
    same id and text count as one document: they get the same result and are not deduplicated
    against each other.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("min_chars and min_lines must be at least 1")
    runs = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_runs(documents, min_chars, min_lines),
    )
    lines = F.split(text_or_empty(input_column("text")), "\n")
    is_unchanged = F.col("spans").isNull()
    return restore_input_columns(
        join_to_texts(prefix_input_columns(documents, document_key()), runs, "left"),
        text=F.when(is_unchanged, input_column("text")).otherwise(
            _remove_line_runs(lines, F.col("spans"))
        ),
        n_lines=F.size(lines),
        removed_runs=F.coalesce("spans", F.array()),
    )


def _find_duplicate_runs(
    documents: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    lines = _build_line_sequences(
        _find_duplicate_lines(documents), min_chars, min_lines
    )
    lcp_df = compute_adjacent_lcp(lines, suffix_array(lines))

    # Each match pairs a run with its suffix array neighbour. Matches in one interval have consecutive
    # ranks and row numbers, so the difference identifies the interval (gaps and islands).
    matches = (
        _find_minimal_runs(lines)
        .join(lcp_df, "address")
        .filter(F.col("lcp") >= F.col("length"))
    )
    occurrences = with_global_row_number(matches, ["length", "rank"], "number").select(
        "length",
        (F.col("rank") - F.col("number")).alias("interval"),
        F.explode(F.array("address", "neighbour")).alias("address"),
    )
    first_occurrences = occurrences.groupBy("length", "interval").agg(
        F.min("address").alias("address")
    )
    duplicates = occurrences.join(
        first_occurrences, ["address", "length"], "left_anti"
    ).join(lines, "address")
    stop = F.col("line_no") + F.col("length")
    return merge_overlapping_spans(
        duplicates.withColumns({"start": F.col("line_no"), "stop": stop})
    )


def _find_duplicate_lines(documents: DataFrame) -> DataFrame:
    """Assign ids to lines that occur more than once. A duplicate run cannot span a unique line."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        fingerprint = F.unhex(F.md5(line)).alias("fingerprint")
        chars = (F.length(line) + 1).alias("chars")
        has_text = line.rlike(r"\S").alias("has_text")
        return F.struct(line_no.alias("line_no"), fingerprint, chars, has_text)

    # Use a separate projection, or the generated code would rehash the whole text for every line.
    line_structs = F.transform(F.split(text_or_empty(), "\n"), build_line_struct).alias(
        "lines"
    )
    by_document = documents.select(document_key(), line_structs)
    lines = materialize(by_document.select("doc", F.inline_outer("lines")))
    duplicate_fingerprints = (
        lines.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    line_ids = with_sort_key(duplicate_fingerprints, ["fingerprint"], "symbol")
    columns = ["doc", "line_no", "symbol", "chars", "has_text"]
    return lines.join(line_ids, "fingerprint").select(*columns).distinct()


def _build_line_sequences(
    lines: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Build a suffix array input sequence from each contiguous block of a document's duplicate lines.

    `forward` and `backward` are the lengths of the shortest qualifying runs that start and end at
    the line, respectively. They are null if no such run fits in the block.
    """
    gap = F.col("line_no") - F.row_number().over(
        Window.partitionBy("doc").orderBy("line_no")
    )
    block_window = Window.partitionBy("doc", "gap")
    asc_window = block_window.orderBy("line_no")
    desc_window = block_window.orderBy(F.desc("line_no"))
    nonblank_line_no = F.when(F.col("has_text"), F.col("line_no"))
    with_offsets = lines.withColumn("gap", gap).withColumns(
        {
            "previous": F.lag("symbol").over(asc_window),
            "passed": F.row_number().over(asc_window),
            "remaining": F.max("line_no").over(block_window) - F.col("line_no") + 1,
            "begin": F.sum("chars").over(asc_window) - F.col("chars"),
            "end": F.sum("chars").over(asc_window),
            "total": F.sum("chars").over(block_window),
            "since_text": F.col("line_no")
            - F.max(nonblank_line_no).over(asc_window)
            + 1,
            "until_text": F.min(nonblank_line_no).over(desc_window)
            - F.col("line_no")
            + 1,
        }
    )

    def compute_min_run_length(
        offset_col: str,
        low: int,
        high: int,
        chars_left: Column,
        lines_left_col: str,
        text_distance_col: str,
    ) -> Column:
        lines_in_range = F.count("*").over(
            block_window.orderBy(offset_col).rangeBetween(low, high)
        )
        length = F.greatest(lines_in_range, F.lit(min_lines), text_distance_col).cast(
            "int"
        )
        fits_in_block = (chars_left >= min_chars) & (length <= F.col(lines_left_col))
        return F.when(fits_in_block & F.isnotnull(text_distance_col), length)

    chars_ahead = F.col("total") - F.col("begin")
    forward = compute_min_run_length(
        "begin", 0, min_chars - 1, chars_ahead, "remaining", "until_text"
    )
    backward = compute_min_run_length(
        "end", 1 - min_chars, 0, F.col("end"), "passed", "since_text"
    )
    columns = ["doc", "line_no", "symbol", "previous", "remaining"]
    with_run_lengths = with_offsets.select(
        *columns, forward.alias("forward"), backward.alias("backward")
    )
    return with_global_row_number(
        materialize(with_run_lengths),
        ["doc.doc_id", "doc.digest", "line_no"],
        "address",
    )


def _find_minimal_runs(lines: DataFrame) -> DataFrame:
    """Return the minimal runs, at most two per line, that together cover every qualifying run.

    Whether a run is minimal depends only on its content, so all of its occurrences are included.
    """
    address = F.col("address")
    forward = F.col("forward")
    backward = F.col("backward")
    forward_run = F.struct(address, forward.alias("length"))
    backward_run = F.struct(
        (address - backward + 1).alias("address"), backward.alias("length")
    )
    runs = lines.select(
        F.inline(F.array(forward_run, F.when(backward > 1, backward_run)))
    )
    return runs.filter(F.col("length").isNotNull()).distinct()


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    def build_mask_segment(run: Column, index: Column) -> Column:
        gap = run.start - F.coalesce(F.get(runs, index - 1).stop, F.lit(0))
        run_mask = F.array_repeat(F.lit(True), run.stop - run.start)
        return F.concat(F.array_repeat(F.lit(False), gap), run_mask)

    removal_mask = F.flatten(F.transform(runs, build_mask_segment))
    retained_lines = F.zip_with(
        lines,
        removal_mask,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.array_join(retained_lines, "\n")
