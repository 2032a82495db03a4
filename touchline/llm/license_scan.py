"""License detection by TF-IDF cosine similarity to templates, with directory inheritance. Runs entirely in the JVM."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lead,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from touchline.functions.text import literal
from touchline.llm.license_templates import (
    LICENSE_NAME_WORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from touchline.operators.joins import lookup_join
from touchline.runtime import materialize_iteration_state, prepare_lookup_table, measure

# Matches license file names. The extension, if any, must be a text format, a license name or a version number.
LICENSE_FILE_NAME = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([_-][^/.]*)?"
    r"((\.[^/]*)?\.(txt|text|md|markdown|rst|adoc|lesser|lib|mit|bsd|apache2?|mpl|[al]?gpl(v?[23])?|[0-9]+))?$"
)
# Lowercase substrings that cover most license statements. None contains a space, so line wrapping cannot split them.
LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permission",
    "redistribut",
    "released",
    "commons",
)
# Maximum character offset at which a license file's title can start.
TITLE_CHARACTERS = 300

_GRANT_PATTERN = r"\b(under|granted|permitted|reserved|released|spdx)\b"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])\s+(?=\p{L})"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
    min_margin: float = 0.005,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the license of each (`doc_id`, `path`, `text`) row, falling back to the nearest license file.

    A header is any sentence or paragraph, anywhere in the text, that contains one of the `keywords`. If a template
    contains no keyword, its longest word is added as one. The keyword "" makes every sentence a header.

    Each distinct header is encoded as a sparse TF-IDF vector of unigrams and bigrams, and scored against the
    (license, text) templates whose name and version it contains. The template with the highest cosine similarity
    matches if it scores at least `min_cosine` and beats every other license by `min_margin`, so ties do not match.
    If a file has several matches, the one that shares the most term weight with its template is selected. A bare
    "all rights reserved" is used only as a last resort.

    Because licenses cite each other, a license file is matched on its full text first, then on its title, and only
    then on sentences that grant rights. An unmatched file inherits from the nearest enclosing directory that has a
    license file. If that license is not recognized, the file's license is also unknown.

    Returns one row per input row with `doc_id`, `path`, `license`, `origin` ("own", "inherited" or "none"), `cosine`
    and `license_file` (the file inherited from). Null or empty text has no license of its own, and a null path
    inherits nothing. Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    text = lower(col("text").cast("string"))
    path = col("path").cast("string")
    is_license_file = path.rlike(LICENSE_FILE_NAME).eqNullSafe(True)
    files = files.select(
        "doc_id",
        path.alias("path"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )
    uncovered_texts = [
        body.lower()
        for _, body in templates
        if not any(kw in body.lower() for kw in keywords)
    ]
    keywords = sorted(
        {
            *keywords,
            *[
                max(re.findall(r"[^\W_]+", body), key=len, default="")
                for body in uncovered_texts
            ],
        }
    )
    headers = _extract_headers(col("text"), col("is_license_file"), keywords)
    files = files.select("doc_id", "path", "is_license_file", headers.alias("headers"))
    files = materialize_iteration_state(
        files.withColumns(
            {"file": monotonically_increasing_id(), "directory": _directory("path")}
        )
    )

    file_headers = files.select("file", inline("headers")).withColumn(
        "digest", unhex(md5("header"))
    )
    matches = _match_templates(
        file_headers.select("digest", "header").distinct(),
        templates,
        min_cosine,
        min_margin,
    )
    rank = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        "standing",
        "weakness",
        "license",
        "cosine",
    )
    best_matches = prepare_lookup_table(
        file_headers.join(prepare_lookup_table(matches), "digest")
        .groupBy("file")
        .agg(F.min(rank).alias("own"))
    )
    files = files.drop("headers").join(best_matches, "file", "left")

    files = lookup_join(
        files, prepare_lookup_table(_find_nearest_license_files(files)), ["directory"]
    )
    match = coalesce("own", "nearest.own")
    origin = (
        when(col("own").isNotNull(), "own")
        .when(match.isNotNull(), "inherited")
        .otherwise("none")
    )
    return files.select(
        "doc_id",
        "path",
        match["license"].alias("license"),
        origin.alias("origin"),
        match["cosine"].alias("cosine"),
        when(col("own").isNull(), col("nearest.path")).alias("license_file"),
    )


def _extract_headers(
    text: Column, is_license_file: Column, keywords: Sequence[str]
) -> Column:
    """Extract candidate license headers as an array of (`header`, `standing`) structs.

    `standing` is the match priority: 0 for a license file's full text, 1 for its title, and 2 otherwise.
    """

    def has_keyword(segment: Column) -> Column:
        return reduce(or_, [segment.contains(kw) for kw in keywords])

    def build_header(segment: Column, priority: Column) -> Column:
        return struct(segment.alias("header"), priority.alias("standing"))

    def assign_priority(segment: Column) -> Column:
        is_title = left(text, length(segment) + TITLE_CHARACTERS).contains(segment)
        return build_header(
            segment,
            when(~is_license_file, 2)
            .when(is_title, 1)
            .when(segment.rlike(_GRANT_PATTERN), 2),
        )

    segments = F.filter(
        concat(split(text, _PARAGRAPH_BREAK), split(text, _SENTENCE_BREAK)), has_keyword
    )
    headers = array_append(
        transform(array_distinct(segments), assign_priority),
        build_header(text, when(is_license_file, 0)),
    )
    return when(
        is_license_file | has_keyword(text),
        F.filter(headers, lambda header: header["standing"].isNotNull()),
    )


def _words(text: Column | str) -> Column:
    """Tokenize text into words and version numbers, normalizing versions such as 2.0 to 2."""
    return regexp_extract_all(
        regexp_replace(text, r"(?<=[0-9])\.0(?![0-9])", ""), lit(_WORD_PATTERN), 0
    )


def _term_frequencies(
    df: DataFrame, key_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram per key."""
    tokenized = df.select(*key_cols, _words(text_col).alias("words")).filter(
        "size(words) > 0"
    )
    bigrams = "zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    terms = tokenized.selectExpr(
        *key_cols, f"explode(concat(words, {bigrams})) AS term"
    )
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each `term` to its `idf` across licenses and its L2-normalized weight per template.

    `is_mark` flags required terms, which identify the license or its version. `marks` is their count per template.
    """
    values_sql = ", ".join(
        f"({i}, {literal(name)}, {literal(text)})"
        for i, (name, text) in enumerate(templates)
    )
    templates_df = spark.sql(
        f"VALUES {values_sql} AS t(template, license, text)"
    ).withColumn("text", lower("text"))
    terms = _term_frequencies(templates_df.coalesce(1), ["template", "license"], "text")
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", _idf(doc_freq, templates))
    norm = sqrt(F.sum(expr("power(tf * idf, 2)")).over(Window.partitionBy("template")))
    terms = terms.withColumn("weight", col("tf") * col("idf") / norm)
    is_required = col("term").isin(*sorted(LICENSE_NAME_WORDS)) | array_contains(
        _words(lower("license")), col("term")
    )
    terms = terms.withColumns(
        {
            "is_mark": is_required,
            "marks": count_if(is_required).over(Window.partitionBy("template")),
        }
    )
    posting = struct("template", "license", "weight", "is_mark", "marks")
    return terms.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _idf(doc_freq: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return 1 + log((1 + len({name for name, _ in templates})) / (1 + doc_freq))


def _match_templates(
    headers: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
    min_margin: float,
) -> DataFrame:
    """Return the `license`, `cosine` and `weakness` (negated dot product) for each header that matches a template."""
    index = prepare_lookup_table(
        _build_template_vectors(headers.sparkSession, templates)
    )
    terms = _term_frequencies(headers.repartition("digest"), ["digest"], "header").join(
        index, "term", "left"
    )
    terms = terms.withColumn(
        "own_weight", col("tf") * coalesce("idf", _idf(lit(0), templates))
    )

    # Append a null posting to each term so the same aggregation also computes the header's squared L2 norm.
    postings = explode(array_append(coalesce("postings", array()), lit(None))).alias(
        "posting"
    )
    products = terms.select("digest", "own_weight", postings).select(
        "digest", "own_weight", "posting.*"
    )
    products = products.groupBy("digest", "template", "license", "marks").agg(
        expr("sum(own_weight * coalesce(weight, own_weight)) AS shared"),
        count_if("is_mark").alias("marks_found"),
    )
    header_window = Window.partitionBy("digest")
    norm = sqrt(F.max(expr("IF(template IS NULL, shared, NULL)")).over(header_window))
    eligible = products.filter("template IS NULL OR marks_found = marks")
    scored = eligible.withColumn("cosine", F.round(col("shared") / norm, 9)).filter(
        "template IS NOT NULL"
    )

    best_score = F.max(
        struct("cosine", F.round(-col("shared"), 9).alias("weakness"))
    ).alias("nearest")
    candidates = (
        scored.filter(col("cosine") >= min_cosine - min_margin)
        .groupBy("digest", "license")
        .agg(best_score)
    )
    rank_window = header_window.orderBy(desc("nearest.cosine"), "license")
    margin = col("nearest.cosine") - lead("nearest.cosine", default=-1.0).over(
        rank_window
    )
    is_match = (
        (row_number().over(rank_window) == 1)
        & (margin >= min_margin)
        & (col("nearest.cosine") >= min_cosine)
    )
    return (
        candidates.withColumn("is_clear", is_match)
        .filter("is_clear")
        .select("digest", "license", "nearest.*")
    )


def _directory(path_col: str) -> Column:
    """Return the path's parent directory with a leading slash, or an empty string for the root."""
    return regexp_replace(
        regexp_replace(concat(lit("/"), path_col), r"/(\.?/)+", "/"), r"/[^/]*$", ""
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the match and path of the `nearest` license file for each directory covered by one."""
    candidate = struct(col("own").isNull().alias("unknown"), "own", "path")
    directories = files.filter("directory IS NOT NULL").groupBy("directory")
    directories = measure(
        directories.agg(F.min(when(col("is_license_file"), candidate)).alias("nearest"))
    )
    license_dirs = (
        directories.for_join()
        .filter("nearest IS NOT NULL")
        .withColumnRenamed("directory", "ancestor")
    )

    path_parts = split("directory", "/")
    ancestors = transform(
        path_parts, lambda _, depth: array_join(F.slice(path_parts, 1, depth + 1), "/")
    )
    ancestor_dirs = directories.table.select(
        "directory", posexplode(ancestors).alias("depth", "ancestor")
    )
    ancestor_licenses = lookup_join(ancestor_dirs, license_dirs, ["ancestor"], "inner")
    return ancestor_licenses.groupBy("directory").agg(
        max_by("nearest", "depth").alias("nearest")
    )
