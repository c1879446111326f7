"""Detect the license of every file in a corpus of source trees, using only Spark built-ins.

Candidate passages are compared with templates by cosine similarity over sparse TF-IDF vectors of
unigrams and bigrams. A file that declares no license inherits one from the nearest ancestor
directory with license files. A license file that matches no template declares an unknown license,
so the files below it never inherit the license of a directory higher up.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.llm.corpus import (
    deduplicate_by_id,
    checkpoint_lookup,
    checkpoint_narrow,
    text_or_empty,
)
from tallyward.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from tallyward.operators.skew import salted_join
from tallyward.runtime import evaluate_once

# Files list their own license before bundled ones, so the first match to meet this threshold wins.
CLOSE_MATCH_COSINE = 0.85
# If a license file's full text meets this threshold, other licenses it mentions are ignored.
VERBATIM_COSINE = 0.98
# Largest template vocabulary collected to the driver to prune passages that cannot match.
MAX_FETCHED_TERMS = 20_000

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_.][^/]*)?$"
_SOURCE_FILE_PATTERN = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|scala|sh|ts)$"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%)[^\n]*+\n?+)++"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\d\n]*+\n"
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright (?:\(c\)|©|\d{4})[^\n]{0,120}?(?=all rights|licensed|released|\n|$)"
)
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)*+"
_PASSAGE = ["doc_id", "passage"]
_TEMPLATE = ["license", "wording"]


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return templates for common licenses, with columns ``license`` and ``text``."""
    licenses, texts = (F.lit(list(column)) for column in zip(*TEMPLATES))
    rows = F.inline(F.arrays_zip(licenses, texts))
    return spark.range(0, 1, 1, 1).select(rows).toDF("license", "text")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read full license texts as templates, taking each license's name from its file name."""
    license_name = F.regexp_replace("_metadata.file_name", r"\.(txt|md)\z", "")
    return (
        spark.read.text(folder, wholetext=True)
        .select(license_name, "value")
        .toDF("license", "text")
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_cosine: float = 0.7,
    *,
    id_col: str = "doc_id",
    repo_col: str = "repo",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each file's ``doc_id``, ``repo``, ``path``, ``license`` and match details.

    The full text is searched. Its passages are, in order, the entire text (only for files named
    like LICENSE or COPYING), then all comment blocks, paragraphs and lines. Each passage matches
    its most similar template scoring at least ``min_cosine``, with ties broken by license name.
    ``license`` is the first close match, or else the match with the highest ``cosine``, except that
    any grant takes precedence over "all rights reserved". ``licenses`` also includes all other
    close matches, unless the entire file matches one template verbatim. An unmatched license file
    gets ``UNKNOWN`` and a null cosine, as does its folder unless another license file there
    matches. ``origin`` is ``own``, ``inherited`` or ``none``, and ``stated_in`` is the path of the
    declaring file. ``templates`` has columns ``license`` and ``text`` and also supplies the
    document frequencies, so a file's result never depends on other source trees.

    Null or empty text declares no license. Files without a path or repository are excluded from
    inheritance in both directions. Rows with a null id are dropped, duplicate ids keep the greatest
    row, other columns are ignored, and empty input produces empty output.
    """
    templates = (
        load_builtin_templates(files.sparkSession) if templates is None else templates
    )
    normalized = files.select(
        as_column(id_col).cast("long").alias("doc_id"),
        as_column(repo_col).cast("string").alias("repo"),
        as_column(path_col).cast("string").alias("path"),
        text_or_empty(text_col).alias("text"),
    )
    files = deduplicate_by_id(normalized)
    best_matches = _resolve_file_licenses(
        _match_templates(files, templates, min_cosine)
    )
    path_parts_sql = "filter(split(path, '/'), step -> step NOT IN ('', '.'))"
    unknown_fields_sql = f"true AS yields, 1D AS distance, '{UNKNOWN}' AS license, double(NULL) AS cosine"
    unknown_license = F.when(
        _is_license_file(),
        F.expr(f"({unknown_fields_sql}, array('{UNKNOWN}') AS licenses)"),
    )
    file_licenses = checkpoint_narrow(
        files.drop("text")
        .join(best_matches, "doc_id", "left")
        .withColumn(
            "own",
            F.coalesce("own", unknown_license).withField("stated_in", F.col("path")),
        )
        .withColumn(
            "folder",
            F.expr(
                f"slice({path_parts_sql}, 1, greatest(size({path_parts_sql}) - 1, 0))"
            ),
        )
    )
    effective_license = F.coalesce("own", "inherited")
    origin = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    return _with_inherited_licenses(file_licenses).select(
        "doc_id",
        "repo",
        "path",
        effective_license["license"].alias("license"),
        effective_license["cosine"].alias("cosine"),
        origin.otherwise("none").alias("origin"),
        effective_license["stated_in"].alias("stated_in"),
        F.coalesce(effective_license["licenses"], F.array()).alias("licenses"),
    )


def _is_license_file() -> Column:
    return F.col("path").rlike(_LICENSE_FILE_PATTERN) & ~F.col("path").rlike(
        _SOURCE_FILE_PATTERN
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Split each file into distinct passages, with ``doc_id``, ``passage`` index and ``text``.

    Passage 0 is the full text of a license file and is flagged as ``whole``.
    """
    passage_texts = F.concat(
        F.when(F.col("named"), F.array("text")).otherwise(F.array()),
        F.regexp_extract_all("text", F.lit(_COMMENT_BLOCK_PATTERN), 0),
        F.split("text", _BLANK_LINE_PATTERN),
        F.split("text", "\n"),
    )
    passages = F.posexplode_outer(F.array_distinct(passage_texts)).alias(
        "passage", "text"
    )
    return (
        files.withColumn("named", _is_license_file())
        .select("doc_id", "named", passages)
        .selectExpr("doc_id", "passage + int(named IS NOT TRUE) AS passage", "text")
        .withColumn("whole", F.col("passage") == 0)
    )


def _filter_candidate_passages(
    passages: DataFrame, cue_words: list[str], term_hashes: list[int], threshold: float
) -> DataFrame:
    """Keep full license files and passages whose cosine upper bound meets ``threshold``.

    A passage must contain one of ``cue_words`` and have enough of its norm in the template terms
    (``term_hashes``). No term outweighs an out-of-vocabulary term, so that share is highest when
    the known terms are equally frequent and each out-of-vocabulary term occurs once.
    """
    is_whole_file = F.col("whole")
    has_cue_word = F.exists("words", lambda word: word.isin(cue_words))
    candidates = evaluate_once(passages, "words", _tokenize(F.col("text"))).filter(
        is_whole_file | has_cue_word
    )
    bigrams_sql = "transform(slice(words, 2, size(words)), (next, place) -> words[place] || ' ' || next)"
    candidates = evaluate_once(
        candidates,
        "terms",
        F.expr(f"transform(words || {bigrams_sql}, t -> xxhash64(t))"),
    )
    hashes_sql = ", ".join(f"{term_hash}L" for term_hash in term_hashes) or "NULL"
    candidates = evaluate_once(
        candidates, "known", F.expr(f"filter(terms, term -> term IN ({hashes_sql}))")
    )
    num_known, num_distinct = (
        F.size(F.array_distinct(name)) for name in ("known", "terms")
    )
    known_squared_norm = (
        num_known * (1 + F.log(F.try_divide(F.size("known"), num_known))) ** 2
    )
    upper_bound = F.sqrt(
        known_squared_norm / (known_squared_norm + num_distinct - num_known)
    )
    return candidates.filter(is_whole_file | (upper_bound >= threshold)).select(
        *_PASSAGE, "text"
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, excluding copyright holder notices."""
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), _COPYRIGHT_HOLDER_PATTERN, ""),
        F.lit(_TERM_PATTERN),
        0,
    )


def _explode_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return one ``term`` row for every unigram and bigram."""
    bigrams_sql = "arrays_zip(words, slice(words, 2, size(words)))"
    return (
        texts.filter("text IS NOT NULL")
        .select(*keys, _tokenize(F.col("text")).alias("words"))
        .selectExpr(*keys, f"inline({bigrams_sql}) AS (word, next)")
        .selectExpr(*keys, "explode(array(word, word || ' ' || next)) AS term")
        .filter("term IS NOT NULL")
    )


def _compute_term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each hashed term."""
    grouped_terms = _explode_terms(texts, keys).groupBy(
        *keys, F.xxhash64("term").alias("term")
    )
    return grouped_terms.agg((1 + F.log(F.count("*"))).alias("tf"))


def _cues(templates: DataFrame, postings: DataFrame, threshold: float) -> list[str]:
    """Return cue words such that any passage with cosine >= ``threshold`` contains at least one.

    The cosine is bounded by the norm of the template's weights over the shared terms. Each
    template therefore contributes words, longest (and so rarest) first, until the terms containing
    none of them have a norm below ``threshold``.
    """
    longest_word_sql = "array_max(transform(split(term, ' '), word -> struct(length(word) AS size, word)))"
    terms = _explode_terms(templates, []).selectExpr(
        "xxhash64(term) AS term", f"{longest_word_sql} AS cue"
    )
    cue_window = Window.partitionBy(*_TEMPLATE).orderBy("cue")
    cumulative_norm = F.sqrt(F.sum(F.col("in_template") ** 2).over(cue_window))
    terms_with_norm = (
        terms.distinct().join(postings, "term").withColumn("reach", cumulative_norm)
    )
    cue_words = (
        terms_with_norm.filter(F.col("reach") >= threshold)
        .select("cue.word")
        .distinct()
    )
    return sorted(row.word for row in cue_words.collect())


def _match_templates(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return passage-template pairs with a ``cosine`` of at least ``min_cosine``."""
    distinct_templates = templates.select("license", "text").dropna().distinct()
    distinct_templates = checkpoint_narrow(
        distinct_templates.withColumn("wording", F.xxhash64("text"))
    )
    template_terms = checkpoint_narrow(
        _compute_term_frequencies(distinct_templates, _TEMPLATE)
    )
    unknown_idf = 1 + math.log(1 + distinct_templates.count())
    idf = (unknown_idf - F.log(1 + F.count("*"))).alias("idf")
    vocabulary = checkpoint_lookup(template_terms.groupBy("term").agg(idf))

    def compute_normalized_tfidf(
        terms: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        # Only template terms are collected, so the vocabulary size bounds the list length.
        weight = F.col("tf") * F.coalesce("idf", F.lit(unknown_idf))
        known_terms = F.collect_list(
            F.when(F.isnotnull("idf"), F.struct("term", weight))
        )
        return (
            terms.join(vocabulary, "term", "left")
            .groupBy(*keys)
            .agg(
                F.sqrt(F.sum(weight * weight)).alias("norm"), known_terms.alias("known")
            )
            .selectExpr(*keys, "norm", "inline(known) AS (term, weight)")
            .selectExpr(*keys, "term", f"weight / norm AS {output_col}")
        )

    postings = checkpoint_lookup(
        compute_normalized_tfidf(template_terms, _TEMPLATE, "in_template")
    )
    # Lower the threshold slightly to allow for cosine rounding.
    passages = _extract_passages(files)
    threshold = min_cosine - 1e-6
    if vocabulary.count() <= MAX_FETCHED_TERMS:
        term_hashes = [row.term for row in vocabulary.collect()]
        passages = _filter_candidate_passages(
            passages,
            _cues(distinct_templates, postings, threshold),
            term_hashes,
            threshold,
        )
    # Passages are expensive per byte; an explicit count stops Spark from coalescing partitions.
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passage_terms = _compute_term_frequencies(
        passages.repartition(num_partitions, "doc_id"), _PASSAGE
    )
    return (
        compute_normalized_tfidf(passage_terms, _PASSAGE, "in_passage")
        .join(postings, "term")
        .groupBy(*_PASSAGE, *_TEMPLATE)
        .agg(F.expr("round(sum(in_passage * in_template), 9) AS cosine"))
        .filter(F.col("cosine") >= min_cosine)
    )


def _resolve_file_licenses(matches: DataFrame) -> DataFrame:
    """Return the declared license per ``doc_id`` as ``own``, a struct that sorts best first."""
    match_struct = F.struct((-F.col("cosine")).alias("distance"), "license", "cosine")
    passage_matches = matches.groupBy("doc_id", "passage").agg(
        F.min(match_struct).alias("match")
    )
    is_rights_reserved = (F.col("license") == RIGHTS_RESERVED).alias("yields")
    is_close = F.col("cosine") >= CLOSE_MATCH_COSINE
    passage_order = F.when(is_close, F.col("passage")).otherwise(math.inf)
    candidate = F.struct(is_rights_reserved, "distance", "license", "cosine")
    best_match = F.min_by(
        candidate, F.struct(is_rights_reserved, passage_order, candidate)
    )
    is_verbatim = F.bool_or(
        (F.col("passage") == 0) & (F.col("cosine") >= VERBATIM_COSINE)
    )
    close_licenses = F.collect_set(F.when(is_close, F.col("license")))
    other_licenses = F.when(is_verbatim, F.array()).otherwise(close_licenses)
    all_licenses = F.sort_array(
        F.array_union(other_licenses, F.array(best_match["license"]))
    )
    own_license = best_match.withField("licenses", all_licenses).alias("own")
    return (
        passage_matches.select("doc_id", "passage", "match.*")
        .groupBy("doc_id")
        .agg(own_license)
    )


def _with_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Add the license ``inherited`` from the nearest licensed folder, resolved once per folder."""
    has_location = F.isnotnull("repo") & F.isnotnull("path")
    licensed_folders = (
        file_licenses.filter(has_location & F.isnotnull("own") & _is_license_file())
        .groupBy("repo", F.col("folder").alias("ancestor"))
        .agg(F.min("own").alias("inherited"))
    )
    inheriting_files = file_licenses.filter(has_location & F.isnull("own"))
    folders = inheriting_files.groupBy("repo", "folder").agg(
        F.count("*").alias("files")
    )
    ancestors_sql = (
        "transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))"
    )
    folder_ancestors = checkpoint_narrow(folders).withColumn(
        "ancestor", F.explode(F.expr(ancestors_sql))
    )
    ancestor_licenses = (
        folder_ancestors.groupBy("repo", "ancestor")
        .agg(F.count("*").alias("folders"))
        .join(licensed_folders, ["repo", "ancestor"], "left")
    )
    depth = F.when(F.isnotnull("inherited"), F.array_size("ancestor"))
    nearest_licenses = (
        salted_join(
            folder_ancestors,
            ancestor_licenses,
            ["repo", "ancestor"],
            "folders",
            "folder",
        )
        .groupBy("repo", "folder", "files")
        .agg(F.max_by("inherited", depth).alias("inherited"))
    )
    resolved_files = salted_join(
        inheriting_files, nearest_licenses, ["repo", "folder"], "files", "doc_id"
    )
    other_files = file_licenses.filter(~has_location | F.isnotnull("own"))
    return resolved_files.unionByName(other_files, allowMissingColumns=True)
