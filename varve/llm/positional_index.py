"""A positional inverted index on Parquet with phrase and proximity search. Spark built-ins only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.llm.columns import (
    let,
    lower_ascii,
    named_struct,
    unique_column_name,
    text_or_empty,
    extract_words,
)
from varve.operators.key_filter import split_by_bloom_filter
from varve.operators.skew import salted_join
from varve.sources.workspace import materialize

# A term is a run of ASCII letters, digits, and non-ASCII characters.
TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
NUM_RAREST_TERMS = 2
# Each probe is five numbers, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_PROBES = 500_000


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms, lowercasing ASCII letters."""
    return extract_words(lower_ascii(text), TERM_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of term positions in each document of a corpus.

    Each task writes the postings for its own documents, sorted by term. Postings are therefore
    never shuffled during a build, and a very common term's posting list is spread across all
    files. Terms and documents are stored as 64-bit hashes; a collision can only add a false
    positive candidate, which the search discards during verification.

    Attributes:
        postings: ``term``, ``document`` and ``position``.
        lexicon: ``term`` and ``frequency``, the length of its posting list.
    """

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> PositionalIndex:
        """Index all documents into ``folder``, which must be empty and shared by all executors."""
        spark = docs.sparkSession
        keyed_df = docs.select(_document_hash().alias("document"), "text")
        term_positions_df = keyed_df.select(
            "document", F.posexplode(extract_terms(text_or_empty())).alias("at", "word")
        )
        postings = term_positions_df.select(
            F.xxhash64("word").alias("term"), "document", F.col("at").alias("position")
        )
        sorted_postings = postings.sortWithinPartitions("term")
        sorted_postings.write.parquet(f"{folder}/postings", compression="zstd")
        lexicon = (
            _read_postings(spark, folder)
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        lexicon.write.parquet(f"{folder}/lexicon")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Open an existing index, which can be reused for any number of searches."""
        lexicon = spark.read.schema("term long, frequency long").parquet(
            f"{folder}/lexicon"
        )
        return cls(_read_postings(spark, folder), lexicon)

    def search(self, docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search the indexed documents for each ``phrase`` value and add a ``matches`` column.

        A phrase matches where its terms appear in order with at most ``slop`` intervening terms
        in total. The posting lists of its rarest terms, each shifted back by the term's offset in
        the phrase, are intersected, and the resulting candidates are verified against the document
        text. The index is read eagerly, so the returned DataFrame does not depend on it.

        Matches are sorted. Each has ``start`` and exclusive ``end`` term positions, its ``phrase``,
        and an ``exact`` flag. Texts and phrases without terms match nothing.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, but is {slop}")
        phrases = phrases.select(
            "phrase", F.xxhash64("phrase").alias("phrase_hash")
        ).distinct()
        starts_df = materialize(self._intersect(self._probes(phrases), slop))
        join_key = unique_column_name(docs, "document")
        candidates_col = unique_column_name(docs, "candidates")
        candidates_df = (
            salted_join(starts_df, phrases, "phrase_hash", "document")
            .groupBy(F.col("document").alias(join_key))
            .agg(F.collect_set(F.struct("start", "phrase")).alias(candidates_col))
        )
        # Most documents have no candidates, so use a Bloom filter to keep them out of the shuffle.
        keyed_df = docs.withColumn(join_key, _document_hash())
        maybe_matched_df, unmatched_df = split_by_bloom_filter(
            keyed_df, starts_df.select("document").distinct().toDF(join_key)
        )
        joined_df = union_all(
            [unmatched_df, maybe_matched_df.join(candidates_df, join_key, "left")]
        )
        matches = _verify_candidates(F.col(candidates_col), slop)
        return joined_df.withColumn("matches", matches).drop(join_key, candidates_col)

    def _probes(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's rarest terms, with their ``offset`` and ``bit`` in ``all_bits``."""
        words = phrases.select(
            "*", F.posexplode(extract_terms(F.col("phrase"))).alias("offset", "word")
        )
        terms = words.withColumn("term", F.xxhash64("word"))
        frequencies_df = salted_join(terms, self.lexicon, "term", "phrase_hash", "left")
        terms_by_frequency = F.sort_array(
            F.collect_list(F.struct("frequency", "offset", "term"))
        )
        rarest_terms_df = frequencies_df.groupBy("phrase", "phrase_hash").agg(
            F.slice(terms_by_frequency, 1, NUM_RAREST_TERMS).alias("rarest")
        )
        return rarest_terms_df.select(
            "*", F.posexplode("rarest").alias("rank", "probe")
        ).selectExpr(
            "probe.term",
            "probe.offset",
            "phrase_hash",
            "shiftleft(1, rank) AS bit",
            "shiftleft(1, size(rarest)) - 1 AS all_bits",
        )

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Intersect posting lists to find the start positions shared by all probes of a phrase."""
        probes = materialize(probes)
        if probes.count() <= MAX_BROADCAST_PROBES:
            matched_postings = self.postings.join(F.broadcast(probes), "term")
        else:
            matched_postings = salted_join(self.postings, probes, "term", "document")
        latest_start = F.col("position") - F.col("offset")
        starts_df = matched_postings.withColumn(
            "start", F.explode(F.sequence(latest_start - slop, latest_start))
        )
        return (
            starts_df.filter("start >= 0")
            .groupBy("document", "phrase_hash", "start", "all_bits")
            .agg(F.bit_or("bit").alias("bits"))
            .filter("bits = all_bits")
            .select("document", "phrase_hash", "start")
        )


def _read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("term long, document long, position int").parquet(
        f"{folder}/postings"
    )


def _document_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _verify_candidates(candidates: Column, slop: int) -> Column:
    """Return the verified matches. Texts without candidates are not tokenized."""

    def verify(terms: Column) -> Column:
        matches = F.transform(
            F.coalesce(candidates, F.array()),
            lambda place: let(
                extract_terms(place["phrase"]),
                lambda phrase_terms: _shortest_match_at(
                    terms, phrase_terms, place, slop
                ),
            ),
        )
        return F.sort_array(F.filter(matches, lambda match: match.isNotNull()))

    return let(F.when(candidates.isNotNull(), extract_terms(text_or_empty())), verify)


def _shortest_match_at(
    terms: Column, phrase_terms: Column, place: Column, slop: int
) -> Column:
    """Return the shortest match at a candidate's start position, or null if there is none."""
    start = place["start"]
    length = F.size(phrase_terms)

    def advance(state: Column, position: Column) -> Column:
        is_next_term = F.get(terms, position) == F.get(phrase_terms, state["found"])
        return F.when(
            is_next_term, named_struct(found=state["found"] + 1, end=position + 1)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        end = state["end"]
        match = named_struct(
            start=start, end=end, phrase=place["phrase"], exact=end - start == length
        )
        return F.when(
            (F.get(terms, start) == phrase_terms[0]) & (state["found"] == length), match
        )

    positions = F.sequence(start, start + length + slop - 1)
    return F.aggregate(
        positions, named_struct(found=F.lit(0), end=start), advance, finish
    )
