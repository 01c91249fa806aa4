"""Detect file licenses by TF-IDF cosine similarity to templates, falling back to the nearest license file.

Only built-in Spark functions are used. Sparse vectors are stored as rows of unigrams and bigrams, and cosine
similarity is computed by joining on the term. Notice sets are deduplicated so each is matched only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ordersieve.operators.lookup import join_dimension
from ordersieve.operators.ranking import first_per_key
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.workspace import stage

MIN_COSINE = 0.5
UNRECOGNISED = "NOASSERTION"
# Keyword stems. Every sentence of a license header is expected to contain at least one.
LEGAL_KEYWORD_PATTERN = "(?i)licen[sc]|copyright|rights reserved|public domain|permission|warrant|distribut|released under|terms of"
SENTENCE_END_PATTERN = r"\.\s|\n[^\w\n]*+\n"
NOTICE_END_PATTERN = r"\n|\. +(?=\p{Lu})"
LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying|copyright)(?:[-_][\w.-]+|\.(?:md|txt|rst|lesser))?$"
# Approximate length of the prefix that contains the title and version in a full license text.
TITLE_CHARACTERS = 200


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the detected ``license`` for each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``templates`` holds (license, text) pairs. A notice anywhere in the file itself takes precedence
    (``origin`` is ``file``). Otherwise the license is inherited from the nearest license file in the same
    or an ancestor directory (``origin`` is ``directory``), and is ``NOASSERTION`` if that file matches no
    template. ``license_path`` and ``cosine`` describe the match, and ``conflict`` is true when the file's
    own license differs from the inherited one. If there is neither, the license is null.

    ``min_cosine`` is inclusive. Any license grant ranks above "all rights reserved"; matches are then ordered
    by descending cosine and ascending name. Null text has no notice, and a null path inherits no
    license. Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    path = _normalize_path(F.col("path"))
    notices = F.col("notices")
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE_PATTERN), F.lit(False))
    file_notices = stage(
        files.select(
            "doc_id",
            "path",
            F.regexp_replace(path, "(?:^|/)[^/]*$", "").alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_notices(F.col("text"), is_license_file).alias("notices"),
        ).withColumn(
            "wording", F.when(F.size(notices) > 0, F.md5(F.array_join(notices, "\0")))
        ),
        "notices",
    )
    notice_sets = (
        file_notices.filter(F.col("wording").isNotNull())
        .select("wording", notices)
        .dropDuplicates(["wording"])
    )
    matches = stage(
        _find_best_matches(notice_sets, templates, min_cosine), "license-matches"
    )
    file_matches = join_dimension(
        file_notices.drop("notices"), matches, "wording", "left", spread_by="doc_id"
    )
    directory_licenses = stage(
        _find_nearest_license_files(
            file_notices.select("directory"), file_matches.filter("is_license_file")
        ),
        "inherited",
    )

    has_own_license = F.col("license").isNotNull()
    inherited = F.col("above")
    return join_dimension(
        file_matches, directory_licenses, "directory", "left", spread_by="doc_id"
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", inherited["license"]).alias("license"),
        F.when(has_own_license, "file")
        .when(inherited.isNotNull(), "directory")
        .alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(inherited["path"])
        .alias("license_path"),
        F.coalesce("cosine", inherited["cosine"]).alias("cosine"),
        F.coalesce(F.col("license") != inherited["license"], F.lit(False)).alias(
            "conflict"
        ),
    )


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, r"[\\/]+", "/"), r"^/|(?<![^/])\./", ""
    )


def _extract_legal_segments(text: Column, separator: str) -> Column:
    return F.filter(
        F.split(text, separator), lambda segment: segment.rlike(LEGAL_KEYWORD_PATTERN)
    )


def _extract_license_header(text: Column) -> Column:
    """Concatenate all sentences that contain a legal keyword, regardless of line wrapping."""
    return F.array_join(_extract_legal_segments(text, SENTENCE_END_PATTERN), "\n")


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract candidate notices: legal lines and sentences, the header, and a license file's title and full text."""
    title = F.left(F.regexp_replace(text, r"\s+", " "), F.lit(TITLE_CHARACTERS))
    title_and_text = F.when(is_license_file, F.array(title, text)).otherwise(F.array())
    segments = F.concat(
        _extract_legal_segments(text, NOTICE_END_PATTERN),
        _extract_legal_segments(text, SENTENCE_END_PATTERN),
        F.array(_extract_license_header(text)),
    )
    candidates = F.concat(
        F.when(text.rlike(LEGAL_KEYWORD_PATTERN), segments).otherwise(F.array()),
        title_and_text,
    )
    return F.array_distinct(F.filter(candidates, lambda candidate: candidate != ""))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``frequency`` of each unigram and bigram ``term`` in ``text``, grouped by ``keys``."""
    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return (
        texts.select(
            *keys,
            F.regexp_extract_all(
                F.lower("text"), F.lit(r"\d+\.\d+|[\p{L}\d]+"), 0
            ).alias("words")
        )
        .select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _l2_normalize(weight: Column, *keys: str) -> Column:
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_template_vectors(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Build TF-IDF vectors for each template's full text and header, counting each license as one IDF document."""
    variants = F.array_distinct(F.array("text", _extract_license_header(F.col("text"))))
    texts = templates.select("license", F.explode(variants).alias("text")).withColumn(
        "template", F.xxhash64("text")
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    return (
        _compute_term_frequencies(texts.distinct(), "license", "template")
        .withColumn("rarity", _inverse_document_frequency(doc_freq, num_licenses))
        .withColumn(
            "template_weight",
            _l2_normalize(F.col("frequency") * F.col("rarity"), "license", "template"),
        )
        .drop("frequency")
    )


def _inverse_document_frequency(doc_freq: Column, num_licenses: int) -> Column:
    return F.log((num_licenses + 1) / doc_freq)


def _find_best_matches(
    notice_sets: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    num_licenses = len(dict(templates))
    templates_df = create_dataframe(
        notice_sets.sparkSession, templates, "license string, text string"
    )
    vectors = stage(
        _build_template_vectors(templates_df, num_licenses), "license-templates"
    )
    idf_lookup = broadcast_if_small(
        vectors.select("term", "rarity").distinct(), no_larger_than=vectors
    )
    # Out-of-vocabulary terms get the maximum IDF, so they still contribute to the notice vector's norm.
    weight = F.col("frequency") * F.coalesce(
        "rarity", _inverse_document_frequency(F.lit(1), max(num_licenses, 1))
    )
    similarities = (
        _compute_term_frequencies(
            notice_sets.select(
                "wording", F.posexplode("notices").alias("view", "text")
            ),
            "wording",
            "view",
        )
        .join(idf_lookup, "term", "left")
        .select(
            "wording",
            "view",
            "term",
            _l2_normalize(weight, "wording", "view").alias("weight"),
        )
        .join(broadcast_if_small(vectors), "term")
        .groupBy("wording", "view", "license", "template")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
                "cosine"
            )
        )
        .filter(F.col("cosine") >= min_cosine)
    )
    return first_per_key(
        similarities.select("wording", "license", "cosine"),
        ["wording"],
        _match_ordering(),
    )


def _match_ordering() -> list[Column]:
    return [
        (F.col("license") == ALL_RIGHTS_RESERVED).asc_nulls_last(),
        F.desc("cosine"),
        F.col("license"),
    ]


def _find_nearest_license_files(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Map each ``directory`` to the nearest license file in it or an ancestor, if any, as the struct ``above``."""
    license_info = F.struct(
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"), "cosine", "path"
    )
    best_files = first_per_key(
        license_files, ["directory"], [*_match_ordering(), F.col("path")]
    )
    licensed_dirs = stage(
        best_files.select(
            F.col("directory").alias("ancestor"), license_info.alias("above")
        ),
        "licensed",
    )
    ancestors = (
        directories.dropna()
        .distinct()
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size(F.split("directory", "/"))))
        )
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    candidates = join_dimension(
        ancestors, licensed_dirs, "ancestor", "inner", spread_by="directory"
    )
    return first_per_key(candidates, ["directory"], [F.desc("depth")]).select(
        "directory", "above"
    )
