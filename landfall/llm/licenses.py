"""License detection for file trees, using only built-in DataFrame functions.

Headers, notices and license files are matched to templates by the cosine similarity of sparse TF-IDF
vectors, computed with a join on terms. A file that declares no license inherits it from the nearest
ancestor directory with a license file. Full texts are read once and never shuffled, passages are
deduplicated before scoring, and ancestors are resolved per directory rather than per file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.frames import create_local_df
from landfall.llm.corpus import (
    input_column,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.license_templates import LICENSE_TEMPLATES, PRECEDENCE
from landfall.llm.steps import materialize
from landfall.operators.joins import lookup

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_COMMENT_MARKERS = r"#|//|/\*|\*|--|;|%|<!--"
_COMMENT_OR_BLANK = rf"^\s*({_COMMENT_MARKERS}|$)"
# Possessive quantifiers stop Java's regex engine from recursing once per line of a long comment.
_COMMENT_LINES = rf"(?md)(?:^[ \t]*+(?:{_COMMENT_MARKERS}).*+\n?)++"
_BLOCK_COMMENT_DELIMITER = r"""/\*|\*/|<!--|-->|"{3}|'{3}"""
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"""[.!?]["')\]]*\s+"""
# Keyword prefilter: text that matches none of these is assumed not to declare a license.
_LICENSE_KEYWORDS = (
    r"licen|copyright|rights\W+reserved|permission|redistribut|public\W+domain|cc0\s"
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Detect the license of each (`repo`, `path`, `text`) row, replacing `text` with these columns:

    - `license`: the name of the most similar template (ties go to the name that sorts last), or null;
    - `similarity`: the cosine similarity of the match, at least `min_similarity`;
    - `license_path`: the path of the file that declares the license;
    - `inherited`: whether the license comes from another file.

    Candidate passages are each file's full comment header and every paragraph, sentence and line
    that contains a license keyword. Comment paragraphs are also matched without adjacent code. For
    a license file (`LICENSE`, `COPYING.txt`, `LICENSE-MIT`), the full text is a candidate too. A
    license file with no match is reported as `NOASSERTION` and still overrides license files in
    parent directories. If a file has several licenses, or a directory has several license files,
    the best match is used.

    All rows are returned, including duplicates. A null repo is treated as a separate repo, and a
    file without a path neither inherits nor propagates a license. Empty and `.` path segments are
    ignored.
    """
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license = F.coalesce(
        F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    file_index = materialize(
        prefix_input_columns(
            files,
            F.monotonically_increasing_id().alias("file"),
            F.when(
                F.size(parts) > 0, _directory_key("repo", parts, F.size(parts) - 1)
            ).alias("folder"),
            is_license.alias("is_license"),
        )
        .withColumn(
            "passages",
            _extract_passages(text_or_empty(input_column("text")), F.col("is_license")),
        )
        .drop(input_column("text"))
    )
    passages = file_index.select("file", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.md5("text"))
    matches = _match_templates(
        passages.drop("file").distinct(), templates, min_similarity
    )
    file_matches = (
        passages.join(materialize(matches), "passage")
        .groupBy("file")
        .agg(F.max("match").alias("own"))
    )
    file_index = materialize(
        file_index.drop("passages").join(file_matches, "file", "left")
    )

    declares_license = F.col("is_license") | F.isnotnull("own")
    declaration = F.struct(
        F.col("own").alias("match"), input_column("path").alias("path")
    )
    resolved = F.when(declares_license, declaration).otherwise(F.col("nearest"))
    return restore_input_columns(
        file_index.join(
            materialize(_find_nearest_license_files(file_index, declaration)),
            "folder",
            "left",
        ),
        license=F.when(
            resolved.isNotNull(),
            F.coalesce(resolved.match.license, F.lit(UNRECOGNIZED)),
        ),
        similarity=resolved.match.similarity,
        license_path=resolved.path,
        inherited=~declares_license & resolved.isNotNull(),
    )


def _directory_key(repo_column: str, parts: Column, depth: Column) -> Column:
    return F.struct(
        F.col(repo_column).alias("repo"), F.slice(parts, 1, depth).alias("parts")
    )


def _find_nearest_license_files(
    file_index: DataFrame, declaration: Column
) -> DataFrame:
    """Find the nearest license file for each directory, searching the directory and its ancestors."""
    licenses_by_dir = file_index.filter("is_license").groupBy(
        F.col("folder").alias("ancestor")
    )
    return (
        file_index.select("folder")
        .distinct()
        .filter(F.isnotnull("folder"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folder.parts"))))
        .withColumn(
            "ancestor",
            _directory_key("folder.repo", F.col("folder.parts"), F.col("depth")),
        )
        .join(
            materialize(licenses_by_dir.agg(F.max(declaration).alias("statement"))),
            "ancestor",
        )
        .groupBy("folder")
        .agg(F.max_by("statement", "depth").alias("nearest"))
    )


def _extract_passages(text: Column, is_license: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        return F.lower(passage).rlike(_LICENSE_KEYWORDS)

    def filter_by_keyword(*passages: Column) -> Column:
        return F.filter(F.array_distinct(F.concat(*passages)), has_keyword)

    def split_each(passages: Column, pattern: str) -> Column:
        return F.flatten(
            F.transform(passages, lambda passage: F.split(passage, pattern))
        )

    lines = F.split(text, "\n")
    first_code_line = F.array_position(
        F.transform(lines, lambda x: x.rlike(_COMMENT_OR_BLANK)), False
    )
    header_lines = F.slice(lines, 1, first_code_line.cast("int") - 1)
    header = F.array_join(
        F.when(is_license | (first_code_line == 0), lines).otherwise(header_lines), "\n"
    )
    comments = F.regexp_extract_all(text, F.lit(_COMMENT_LINES), 0)
    sections = filter_by_keyword(
        F.array(header, text), comments, F.split(text, _BLOCK_COMMENT_DELIMITER)
    )
    paragraphs_and_lines = filter_by_keyword(
        split_each(sections, _PARAGRAPH_END), lines
    )
    sentences = split_each(paragraphs_and_lines, _SENTENCE_END)
    return F.when(
        has_keyword(text),
        filter_by_keyword(F.array(header), paragraphs_and_lines, sentences),
    )


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency, 1 + log(count), of each unigram and bigram in `text`.

    Version numbers such as `2.0` are treated as a single token.
    """
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{N}+\.\p{N}+|[\p{L}\p{N}]+"), 0
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with("words", next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    keys = passages.drop("text").columns
    return (
        passages.select(*keys, words.alias("words"))
        .select(
            *keys, F.explode(F.array_compact(F.concat("words", bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Build an inverted index (`term`, `idf`, `postings`) of the L2-normalized template vectors.

    IDF is computed over licenses, so terms that distinguish licenses get the highest weight. Also
    returns the `idf` for out-of-vocabulary terms.
    """
    rows = [
        (name, PRECEDENCE.get(name, 0), template_id, text)
        for name, texts in templates.items()
        for template_id, text in enumerate([f"SPDX-License-Identifier: {name}", *texts])
    ]
    schema = {
        "license": "string",
        "precedence": "bigint",
        "wording": "bigint",
        "text": "string",
    }

    def idf(n_licenses: Column) -> Column:
        return 1 + F.log((1 + len(templates)) / (1 + n_licenses))

    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "wording")))
    template_index = (
        _term_frequencies(create_local_df(spark, schema, rows).coalesce(1))
        .withColumn(
            "idf",
            idf(F.size(F.collect_set("license").over(Window.partitionBy("term")))),
        )
        .withColumn("unit", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "precedence", "wording", "unit")).alias(
                "postings"
            )
        )
    )
    return materialize(template_index), idf(F.lit(0))


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best template `match` for each `passage`, ignoring those below `min_similarity`."""
    template_index, unknown_idf = _build_template_index(
        passages.sparkSession, templates
    )
    weight = F.col("tf") * F.coalesce("idf", unknown_idf)
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    return (
        lookup(_term_frequencies(passages), template_index, "term", "left")
        .select("passage", (weight / norm).alias("own_unit"), "postings")
        .select("passage", "own_unit", F.inline("postings"))
        .groupBy("passage", "license", "precedence", "wording")
        .agg(F.round(F.sum(F.col("own_unit") * F.col("unit")), 6).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.max(F.struct("precedence", "similarity", "license")).alias("match"))
    )
