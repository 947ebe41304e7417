"""License detection using TF-IDF cosine similarity to templates and directory-level inheritance.

Everything is a DataFrame operation. A prefilter applied during the text scan drops passages that
cannot match a template, and passages are deduplicated across files before they are scored.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    exists,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from airshed.errors import AirshedError
from airshed.llm.license_templates import (
    SEE_LICENSE_FILE,
    PROPRIETARY,
    default_templates,
)
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import keep_first
from airshed.session import materialize

MIN_COSINE = 0.75
MAX_TEMPLATE_TERMS = 1_000_000
UNKNOWN = "unknown"

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)([-._][^/]*)?$"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])\s"
_CLAUSE_BREAK = rf"{_PARAGRAPH_BREAK}|(?<=[.!?:])\s"
_TERM = r"(\p{L}++|\d++(?:\.(?!0\b)\d++)?)(?:(?<=\d)\.0\b)?"

# Patterns for SPDX tags and expressions, and for "licensed under" claims and their negations.
_TAG = "SPDX-License-Identifier:"
_IDENTIFIER = r"\(*+[\w.+-]*[\w+]\)*+"
_SPDX_EXPRESSION = (
    rf"{_TAG}[ \t]*({_IDENTIFIER}(?: +(?i:AND|OR|WITH) +{_IDENTIFIER})*+)"
)
_LICENSE_CLAIM = r"""(?ix) licen[sc]ed\ under\b | \bunder\ the\ terms\ of\b [^.]{0,200} (licen[sc]e|GPL)
    | (released|distributed|available)\ under\b [^.]{0,200} (licen[sc]e|GPL)"""
_NEGATED_LICENSE_CLAIM = r"(?i)(\bnot|n't|\bnever|\bno longer) (licen[sc]ed|released|distributed|available) under"

# Results that rank below an explicit license grant, from highest to lowest priority.
_LOW_PRIORITY_LICENSES = [SEE_LICENSE_FILE, UNKNOWN, PROPRIETARY]


class _PassagePrefilter(NamedTuple):
    """Template statistics used to skip passages that cannot reach ``min_cosine``.

    Attributes:
        cues: Cue terms. A matching passage must contain at least one.
        by_weight: All template terms grouped by squared weight, rounded up and scaled so that an
            out-of-vocabulary term has weight 1.
        most_paragraphs: Maximum paragraphs per passage. This is the highest clause count of any
            template, since each clause may be formatted as its own paragraph.
    """

    licenses: list[str]
    vocabulary: list[str]
    cues: list[str]
    by_weight: dict[float, list[str]]
    most_paragraphs: int
    min_cosine: float


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the license of each file, given rows of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, its ``cosine`` similarity, and ``stated_in``, the id
    of the declaring file. ``origin`` is ``own`` for a header or notice anywhere in the file itself,
    and ``inherited`` when it comes from the nearest enclosing directory whose license file declares
    one. If neither applies, all four are null. A null text declares no license, a null path
    inherits none, and duplicate rows each get a result. Extra columns are ignored regardless of
    their names, and empty input produces empty output.

    A file that claims a license matching no template, or negates one, is ``unknown`` and does not
    inherit. A file that refers to the license file inherits, falling back to ``unknown``. An SPDX
    tag yields its full expression, with ``unknown`` for each identifier not in the templates.

    An explicit grant takes precedence over these claims and references, which in turn outrank a
    bare reservation of rights. The first grant in a file is used, since licenses of bundled works
    come after it. That grant may be a prefix of a longer license in the same family, such as
    ``BSD-``. Among such matches, and among the license files of one directory, the longest match
    wins, with ties broken by license name and then by lowest id.

    ``templates`` has ``license`` and ``text`` columns. Files are matched by sentence and by spans
    of consecutive paragraphs; license files are also matched on their full text.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    template_tf, num_licenses = _template_term_frequencies(templates)
    prefilter = _build_prefilter(templates, num_licenses, min_cosine)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    file_passages = materialize(
        files.select(
            struct("doc_id", "path").alias("file"),
            is_license_file.alias("is_license_file"),
            _extract_candidate_passages(col("text"), is_license_file, prefilter).alias(
                "passages"
            ),
        )
    )
    passages = file_passages.select("file", "is_license_file", inline("passages"))
    text_passages = passages.filter("license is null").drop("license")
    matches = _match_templates(
        text_passages.select("text").distinct(), template_tf, num_licenses, min_cosine
    )
    hashed = text_passages.withColumn("passage", xxhash64("text"))
    matched = join_lookup(hashed, matches, ["passage"], "inner")
    declared_scores = {
        "overlap": lit(math.inf),
        "cosine": when(col("license") != UNKNOWN, 1.0),
    }
    declared = passages.dropna(subset="license").withColumns(declared_scores)
    all_matches = matched.unionByName(declared, allowMissingColumns=True)
    own_licenses = materialize(
        _select_first_license_match(all_matches, prefilter.most_paragraphs)
    )

    file_dirs = file_passages.select("file", _directory_segments())
    license_files = own_licenses.filter(
        col("is_license_file") & (col("own.license") != SEE_LICENSE_FILE)
    )
    dir_licenses = license_files.groupBy(_directory_segments()).agg(
        F.min("own").alias("inherited")
    )
    inherited = _resolve_directory_licenses(
        file_dirs.select("directory").distinct(), dir_licenses
    )
    joined = join_lookup(
        file_dirs.join(own_licenses, "file", "left"), inherited, ["directory"]
    )
    inherits = isnotnull("inherited") & (
        coalesce("own.license", lit(SEE_LICENSE_FILE)) == SEE_LICENSE_FILE
    )
    resolved = when(inherits, col("inherited")).otherwise(col("own"))
    origin = when(inherits, "inherited").when(resolved.isNotNull(), "own")
    license_cols = [
        resolved[name].alias(name) for name in ("license", "cosine", "stated_in")
    ]
    result = joined.select("file.*", *license_cols, origin.alias("origin"))
    return result.replace(SEE_LICENSE_FILE, UNKNOWN, "license")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so lambdas don't recompute it per element."""
    return transform(array(value), func)[0]


def _build_prefilter(
    templates: DataFrame, num_licenses: int, min_cosine: float
) -> _PassagePrefilter:
    """Build the passage prefilter from the templates.

    The cue terms of a template or clause are all its terms except the lowest-weighted ones, which
    together cannot reach ``min_cosine``.
    """
    valid_templates = templates.select("license", "text").dropna()
    clauses = F.filter(split("text", _CLAUSE_BREAK), lambda clause: clause.rlike(_TERM))
    (max_clauses,) = valid_templates.agg(F.max(size(clauses))).first()
    parts = valid_templates.select(
        "license", explode(array_append(clauses, col("text"))).alias("text")
    )
    parts = parts.distinct().withColumn("part", xxhash64("text"))
    term_freqs = _term_frequencies(parts, "license", "part")
    doc_freqs = term_freqs.groupBy("term").agg(count_distinct("license").alias("users"))
    squared_weight = (col("tf") * _idf(col("users"), num_licenses)) ** 2
    part_window = Window.partitionBy("license", "part")
    running_sum = F.sum(squared_weight).over(
        part_window.orderBy(squared_weight, F.length("term"), "term")
    )
    max_cosine = F.round(
        sqrt(running_sum / F.sum(squared_weight).over(part_window)), 6
    ).alias("reach")
    cues = (
        term_freqs.join(doc_freqs, "term")
        .select("term", max_cosine)
        .filter(col("reach") >= min_cosine)
    )

    def collect_distinct(df: DataFrame, column: str) -> list[str]:
        return sorted(df.agg(collect_set(column)).first()[0])

    weight = (
        ceil(8 * (_idf(col("users"), num_licenses) / _idf(lit(0), num_licenses)) ** 2)
        / 8
    )
    by_weight = dict(
        sorted(doc_freqs.groupBy(weight).agg(collect_list("term")).collect())
    )
    lookups = (
        collect_distinct(valid_templates, "license"),
        sum(by_weight.values(), []),
        collect_distinct(cues, "term"),
    )
    return _PassagePrefilter(*lookups, by_weight, max_clauses or 1, min_cosine)


def _extract_candidate_passages(
    text: Column, is_license_file: Column, prefilter: _PassagePrefilter
) -> Column:
    """Return the sentences, paragraph spans and full license file text that pass the prefilter.

    Each passage has its ``text`` and the indices of its ``first`` and ``last`` paragraphs, counting
    only paragraphs with a cue term or a declared license. For an SPDX tag or a license claim,
    ``license`` is set instead of ``text``.
    """
    null_string = lit(None).cast("string")

    def make_passage(
        passage_text: Column,
        first: Column,
        last: Column,
        declared: Column = null_string,
    ) -> Column:
        fields = {
            "text": passage_text,
            "first": first,
            "last": last,
            "license": declared,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_term_weight(acc: Column, term: Column) -> Column:
        cases = (
            when(term.isin(terms), weight)
            for weight, terms in prefilter.by_weight.items()
        )
        return acc + coalesce(*cases, lit(0.0))

    def parse_sentence(sentence: Column) -> Column:
        def summarize_terms(terms: Column) -> Column:
            known_terms = F.filter(terms, lambda term: term.isin(prefilter.vocabulary))
            return struct(
                sentence.alias("text"),
                exists(terms, lambda term: term.isin(prefilter.cues)).alias("has_cue"),
                aggregate(known_terms, lit(0.0), add_term_weight).alias("known"),
                F.filter(terms, lambda term: ~term.isin(prefilter.vocabulary)).alias(
                    "foreign"
                ),
            )

        return _bind_once(_tokenize(sentence), summarize_terms)

    def parse_paragraph(paragraph: Column) -> Column:
        sentences = transform(split(paragraph, _SENTENCE_BREAK), parse_sentence).alias(
            "sentences"
        )
        declared = _extract_declared_license(paragraph, prefilter).alias("named")
        return struct(paragraph.alias("text"), sentences, declared)

    def is_relevant(paragraph: Column) -> Column:
        has_cue = array_contains(paragraph["sentences"]["has_cue"], True)
        return has_cue | paragraph["named"].isNotNull()

    def could_match(sentences: Column) -> Column:
        # Out-of-vocabulary (OOV) terms only increase the norm. A known term that occurs n times
        # adds at most (1 + ln n)^2 <= 4n/e times its weight to the squared overlap.
        known_weight = aggregate(sentences["known"], lit(0.0), lambda acc, x: acc + x)
        min_cosine_sq = max(prefilter.min_cosine**2 - 1e-5, 1e-3)
        oov_terms = flatten(sentences["foreign"])
        max_oov = floor(
            known_weight * (4 / math.e * (1 - min_cosine_sq) / min_cosine_sq)
        ).cast("int")

        def is_within_oov_limit(limit: Column) -> Column:
            prefix_count = size(array_distinct(F.slice(oov_terms, 1, 2 * limit + 2)))
            return (prefix_count <= limit) & (size(array_distinct(oov_terms)) <= limit)

        return _bind_once(max_oov, is_within_oov_limit)

    def extract_from_paragraphs(paragraphs: Column) -> Column:
        def extract_starting_at(paragraph: Column, first: Column) -> Column:
            def make_candidate(parts: Column, sentences: Column) -> Column:
                passage_text = array_join(parts["text"], " ")
                is_candidate = could_match(sentences) & ~passage_text.rlike(
                    _NEGATED_LICENSE_CLAIM
                )
                return when(
                    is_candidate,
                    make_passage(passage_text, first, first + size(parts) - 1),
                )

            def make_span(length: Column) -> Column:
                parts = F.slice(paragraphs, first + 1, length)
                return make_candidate(parts, flatten(parts["sentences"]))

            cue_sentences = F.filter(
                paragraph["sentences"], lambda sentence: sentence["has_cue"]
            )
            sentence_passages = transform(
                cue_sentences, lambda s: make_candidate(array(s), array(s))
            )
            max_length = least(size(paragraphs) - first, lit(prefilter.most_paragraphs))
            spans = transform(sequence(lit(1), max_length), make_span)
            declared = paragraph["named"]
            declaration = when(
                declared.isNotNull(), make_passage(null_string, first, first, declared)
            )
            return concat(array_distinct(sentence_passages), spans, array(declaration))

        return flatten(transform(paragraphs, extract_starting_at))

    def extract_from_file(paragraphs: Column) -> Column:
        use_full_text = is_license_file & could_match(flatten(paragraphs["sentences"]))
        full_text = when(
            use_full_text & ~text.rlike(_NEGATED_LICENSE_CLAIM),
            make_passage(text, lit(0), size(paragraphs)),
        )
        return array_append(
            _bind_once(F.filter(paragraphs, is_relevant), extract_from_paragraphs),
            full_text,
        )

    return array_compact(
        _bind_once(
            transform(split(text, _PARAGRAPH_BREAK), parse_paragraph), extract_from_file
        )
    )


def _extract_declared_license(
    paragraph: Column, prefilter: _PassagePrefilter
) -> Column:
    """Return the paragraph's SPDX expression, ``unknown`` for a free-text claim, or else null."""
    valid_tokens = ["and", "or", "with", *map(str.lower, prefilter.licenses)]

    def validate_expression(tokens: Column) -> Column:
        def validate_token(token: Column, index: Column) -> Column:
            name = regexp_replace(lower(token), r"[()+]|-only|-or-later", "")
            is_valid = name.isin(valid_tokens) | (
                lower(get(tokens, index - 1)) == "with"
            )
            return when(is_valid, token).otherwise(
                regexp_replace(token, r"[^()]+|^$", UNKNOWN)
            )

        return array_join(transform(tokens, validate_token), " ")

    spdx_expression = _bind_once(
        split(regexp_extract(paragraph, _SPDX_EXPRESSION, 1), " +"), validate_expression
    )
    # Every claim contains "under", and a substring check is much faster than the regex.
    is_claim = (
        paragraph.contains("nder") | paragraph.contains("NDER")
    ) & paragraph.rlike(_LICENSE_CLAIM)
    return when(paragraph.contains(_TAG), spdx_expression).when(is_claim, UNKNOWN)


def _select_first_license_match(matches: DataFrame, max_paragraphs: int) -> DataFrame:
    """Select each file's ``own`` license: its first grant, or a longer same-family match nearby."""
    priority_rank = array_position(lit(_LOW_PRIORITY_LICENSES), col("license")).alias(
        "weakness"
    )
    neg_overlap = (-col("overlap")).alias("shortness")
    stated_in = col("file.doc_id").alias("stated_in")
    # Tie-breaker: a header plus an unrelated paragraph has the same overlap but a lower cosine.
    neg_cosine = (-col("cosine")).alias("distance")
    own_license = struct(
        priority_rank, neg_overlap, "license", stated_in, neg_cosine, "cosine"
    )
    file_keys = ["file", "is_license_file"]
    return (
        matches.withColumn("family", substring_index("license", "-", 1))
        .groupBy(*file_keys, "family", "first")
        .agg(
            F.min(own_license).alias("own"),
            F.min(struct(priority_rank, "last", neg_overlap, "family")).alias(
                "opening"
            ),
        )
        .withColumn("opening", F.min("opening").over(Window.partitionBy(file_keys)))
        .filter(f"family = opening.family and first < opening.last + {max_paragraphs}")
        .groupBy(file_keys)
        .agg(F.min("own").alias("own"))
    )


def _tokenize(text: Column) -> Column:
    """Extract lowercase words and version numbers, normalizing 2.0 to 2 and licence to license."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(_TERM), 1)


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Return the terms of each text with their sublinear term frequency, ``1 + ln(count)``."""

    def count_terms(terms: Column) -> Column:
        def count_runs(starts: Column) -> Column:
            def make_entry(start: Column, index: Column) -> Column:
                count = coalesce(get(starts, index + 1), size(terms)) - start
                return struct(terms[start].alias("term"), (1 + log(count)).alias("tf"))

            return transform(starts, make_entry)

        def is_run_start(index: Column) -> Column:
            return ~get(terms, index).eqNullSafe(get(terms, index - 1))

        return _bind_once(
            F.filter(transform(terms, lambda _, index: index), is_run_start), count_runs
        )

    return df.select(
        *keys, inline(_bind_once(sort_array(_tokenize(col("text"))), count_terms))
    )


def _template_term_frequencies(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the term frequencies of every template and the number of distinct licenses."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    term_freqs = materialize(
        _term_frequencies(
            valid_templates.withColumn("template", xxhash64("text")),
            "license",
            "template",
        )
    )
    num_terms, num_licenses = term_freqs.agg(
        F.count("*"), count_distinct("license")
    ).first()
    if num_terms > MAX_TEMPLATE_TERMS:
        raise AirshedError(f"the templates hold more than {MAX_TEMPLATE_TERMS} terms")
    return term_freqs, num_licenses


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    return 1 + log((1 + num_licenses) / (1 + doc_freq))


def _match_templates(
    passages: DataFrame, template_tf: DataFrame, num_licenses: int, min_cosine: float
) -> DataFrame:
    """Return the most similar template for each passage that scores at least ``min_cosine``.

    IDF is computed over the licenses only, with out-of-vocabulary terms weighted highest, so a
    passage's result is independent of the other passages. A single shared term is not a match,
    whatever its weight, unless it is the template's only term. This avoids false positives such as
    the German word "Mit."
    """
    idf = _idf(count_distinct("license"), num_licenses).alias("idf")
    idf_lookup = broadcast(template_tf.groupBy("term").agg(idf))
    weight = col("tf") * coalesce("idf", _idf(lit(0), num_licenses))

    def vectorize(term_freqs: DataFrame, *keys: str) -> DataFrame:
        # Out-of-vocabulary terms only affect the norm, so they are summed before the shuffle.
        known_term = when(col("idf").isNotNull(), col("term")).alias("term")
        norm = sqrt(F.sum("square").over(Window.partitionBy(*keys)))
        return (
            term_freqs.join(idf_lookup, "term", "left")
            .groupBy(*keys, known_term)
            .agg(F.sum(weight * weight).alias("square"))
            .select(*keys, "term", sqrt("square").alias("weight"), norm.alias("norm"))
        )

    template_vectors = vectorize(template_tf, "license", "template").selectExpr(
        "license", "template", "term", "weight / norm as unit"
    )
    hashed = passages.withColumn("passage", xxhash64("text"))
    overlap = F.sum(col("weight") * col("unit"))
    cosine = when((F.count("*") > 1) | (F.max("unit") == 1), overlap / F.max("norm"))
    scored = (
        vectorize(_term_frequencies(hashed, "passage"), "passage")
        .join(broadcast(template_vectors), "term")
        .groupBy("passage", "license", "template")
        .agg(F.round(overlap, 6).alias("overlap"), F.round(cosine, 6).alias("cosine"))
        .filter(col("cosine") >= min_cosine)
    )
    return keep_first(scored, ["passage"], [desc("cosine"), "license"]).drop("template")


def _directory_segments() -> Column:
    """Return the file's parent directory as an array of path segments."""
    segments = split(regexp_replace("file.path", "[^/]*$", ""), "/")
    return array_remove(array_remove(segments, ""), ".").alias("directory")


def _resolve_directory_licenses(
    directories: DataFrame, dir_licenses: DataFrame
) -> DataFrame:
    """Return each directory's declared license, falling back to its nearest ancestor's."""
    depth = explode(sequence(lit(0), size("directory"))).alias("depth")
    ancestors = directories.dropna().select("directory", depth)
    ancestors = ancestors.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    dir_licenses = dir_licenses.withColumnRenamed("directory", "ancestor")
    ancestor_licenses = join_lookup(ancestors, dir_licenses, ["ancestor"], "inner")
    return keep_first(ancestor_licenses, ["directory"], [desc("depth")]).select(
        "directory", "inherited"
    )
