"""Detect license text by n-gram diagonal voting, using only built-in column functions.

Each word k-gram shared by a document and a template votes for a diagonal: the word offset at which
the template would start in the document. An exact copy puts all its votes on one diagonal, while
insertions and deletions shift later votes to nearby diagonals. Nearby diagonals are merged, and
each candidate span is verified against the template by word-level edit distance. Only the votes
are shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.license_templates import NOTICES, PHRASES, Template
from candlewick.llm.rows import prepare_join_side, row_key
from candlewick.llm.text import ascii_lower, text_or_empty

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3

# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 500_000

# Equivalent of `WORD_PATTERN` for text that has not been lowercased.
_CASED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Verification encodes each word as a single character, starting at this code point.
_FIRST_SYMBOL = 0x10000

_CATALOG_SCHEMA = """array<struct<
    template: int, label: string, words: array<string>, keywords: array<string>,
    gram_words: int, max_edits: int, min_votes: int
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*PHRASES, *NOTICES),
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (all template occurrences) for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match contains `first_word` (zero-based), `template` (an index into `templates`), the template's
    `label`, `n_words` and `similarity` (1 - word edit distance / template length).

    Null or empty texts have no words or matches, and long texts are not truncated. Matches of
    different templates may overlap, and are sorted by position and then by template. Rows with a
    null or duplicate id get their own results. Other columns are ignored, and empty input produces
    an empty result.
    """
    catalog = _TemplateCatalog(templates, gram_words)
    texts = docs.select("doc_id", row_key(), text_or_empty().alias("text"))
    spans = _select_candidate_spans(_count_diagonal_votes(texts, catalog))
    spans_by_doc = spans.groupBy("row_key").agg(
        F.collect_set(F.struct("first_word", "template", "n_words")).alias("spans")
    )
    matches = _verify_spans(F.col("words"), F.coalesce("spans", F.array()), catalog)
    return (
        texts.join(
            prepare_join_side(spans_by_doc, weight=F.size("spans")), "row_key", "left"
        )
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(_CASED_WORD_PATTERN), 0)
        )
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            matches.alias("matches"),
        )
    )


class _TemplateCatalog:
    """Tokenized templates, stored as a literal array of structs."""

    def __init__(self, templates: Sequence[Template], gram_words: int) -> None:
        to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
        tokenized = [
            re.findall(WORD_PATTERN, template.text.translate(to_lower))
            for template in templates
        ]
        lengths = list(map(len, tokenized))
        if not 0 < min(lengths, default=0) <= sum(lengths) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need a word each and {MAX_TEMPLATE_WORDS} at most in all"
            )
        self.gram_words = gram_words
        self.shortest_gram = min(gram_words, *lengths)
        self.symbols = "".join(chr(_FIRST_SYMBOL + i) for i in range(max(lengths) + 1))

        entries = []
        for index, (template, words) in enumerate(zip(templates, tokenized)):
            k = gram_words if len(words) >= gram_words else self.shortest_gram
            max_edits = int(template.tolerance * len(words))
            entries.append(
                {
                    "template": index,
                    "label": template.label,
                    "words": words,
                    "keywords": [
                        keyword.translate(to_lower) for keyword in template.keywords
                    ],
                    "gram_words": k,
                    "max_edits": max_edits,
                    # Each edit invalidates at most k of the template's k-grams.
                    "min_votes": len(words) - k + 1 - k * max_edits,
                }
            )
        self.entries = F.from_json(F.lit(json.dumps(entries)), _CATALOG_SCHEMA)

    def grams(self, df: DataFrame) -> DataFrame:
        """Explode `words` into one row per `position`, with hashes of the n-grams starting there.

        `gram` hashes k words. `short_gram` is capped at the length of the shortest template.
        """
        shifted = [
            F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
            for offset in range(self.gram_words)
        ]
        words = [F.col("run")[f"word_{offset}"] for offset in range(self.gram_words)]
        other_cols = df.drop("words").columns
        # An outer explode stops Spark from tokenizing each text again to filter out empty arrays.
        ngrams = F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run")
        return df.select(*other_cols, ngrams).select(
            *other_cols,
            "position",
            F.xxhash64(*words[: self.shortest_gram]).alias("short_gram"),
            F.xxhash64(*words).alias("gram"),
        )


def _count_diagonal_votes(texts: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Count votes per document, template and diagonal, with the first and last match positions."""
    templates = texts.sparkSession.range(1).select(F.inline(catalog.entries))
    template_ngrams = (
        catalog.grams(
            templates.drop("label", "keywords").withColumn("length", F.size("words"))
        )
        .where("position + gram_words <= length")
        .withColumnsRenamed({"position": "place", "gram": "template_gram"})
    )
    words = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")
    is_match = (F.col("gram_words") < catalog.gram_words) | (
        F.col("gram") == F.col("template_gram")
    )
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    return (
        catalog.grams(texts.select("row_key", words))
        .join(F.broadcast(template_ngrams), "short_gram")
        .where(is_match)
        .groupBy("row_key", "template", "length", "max_edits", "min_votes", diagonal)
        .agg(
            F.size(F.collect_set("place")).alias("votes"),
            F.min("position").alias("first_voter"),
            F.max("position").alias("last_voter"),
        )
    )


def _select_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return spans for diagonals that are local vote maxima and have enough merged votes."""
    # Scale diagonals so a fixed range frame of +/-1 covers each template's edit limit.
    scaled = F.col("diagonal") / (F.col("max_edits") + 0.5)
    window = (
        Window.partitionBy("row_key", "template").orderBy(scaled).rangeBetween(-1, 1)
    )
    best_diagonal = F.max(F.struct("votes", "diagonal")).over(window).diagonal
    start_diagonal = (
        F.max(F.struct(-F.col("first_voter"), "votes", "diagonal"))
        .over(window)
        .diagonal
    )
    end_diagonal = (
        F.max(F.struct("last_voter", "votes", "diagonal")).over(window).diagonal
    )
    first_word = F.greatest(start_diagonal, F.lit(0))
    merged = votes.withColumns(
        {
            "leader": best_diagonal,
            "merged_votes": F.sum("votes").over(window),
            "first_word": first_word,
            "n_words": F.greatest(
                end_diagonal + F.col("length") - first_word, F.lit(0)
            ),
        }
    )
    return merged.where("diagonal = leader AND merged_votes >= min_votes")


def _verify_spans(words: Column, spans: Column, catalog: _TemplateCatalog) -> Column:
    """Return the spans that contain all their template's keywords and are within its edit limit."""

    def extract_words(span: Column) -> Column:
        span_words = F.transform(
            F.slice(words, span.first_word + 1, span.n_words), ascii_lower
        )
        return span.withField("found", span_words).withField(
            "wanted", catalog.entries[span.template]
        )

    def add_edit_distance(span: Column) -> Column:
        def encode_word(word: Column) -> Column:
            position = F.array_position(span.wanted.words, word).cast("int")
            return F.substr(F.lit(catalog.symbols), position + 1, F.lit(1))

        sequences = (span.found, span.wanted.words)
        encoded = (
            F.array_join(F.transform(sequence, encode_word), "")
            for sequence in sequences
        )
        return span.withField("edits", F.levenshtein(*encoded))

    def is_match(span: Column) -> Column:
        missing_keywords = F.array_except(span.wanted.keywords, span.found)
        return (span.edits <= span.wanted.max_edits) & (F.size(missing_keywords) == 0)

    def to_match_struct(span: Column) -> Column:
        return F.struct(
            span.first_word.alias("first_word"),
            span.template.alias("template"),
            span.wanted.label.alias("label"),
            F.size(span.found).alias("n_words"),
            (1 - span.edits / F.size(span.wanted.words)).alias("similarity"),
        )

    scored_spans = F.transform(F.transform(spans, extract_words), add_edit_distance)
    return F.sort_array(F.transform(F.filter(scored_spans, is_match), to_match_struct))
