"""A positional inverted index stored as a table, with phrase search. No Python UDFs are used.

A posting records the ``doc`` and ``position`` at which a ``term`` occurs. A phrase is looked up by
its rarest terms: the positions of the rarest, minus that term's offset in the phrase, give
candidate starts, which are intersected with the posting lists of the next rarest. The few remaining
candidates are verified against the text, and other texts are not shuffled. Posting lists are joined
on document and position, so a common term does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    floor,
    get,
    inline_outer,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.columns import with_column_evaluated_once
from ordermill.llm.frames import ascii_lower, document_key, store
from ordermill.operators.joins import fits_broadcast, lookup, apply_bloom_filter
from ordermill.storage.scratch import scratch_folder

# Listed individually so that Java matches them by table lookup. Ranges are several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_TERM = f"[^{_SEPARATORS}]+"
_LISTS_TO_INTERSECT = 3
_ZONE_WORDS = 64


def tokenize(text: Column) -> Column:
    """Split a text into terms on non-alphanumeric ASCII characters, lower-casing A to Z."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(_TERM), 0)


def term_count(text: Column) -> Column:
    """Count the terms that ``tokenize`` would return."""
    return regexp_count(coalesce(text, lit("")), lit(_TERM)).cast("long")


@dataclass(frozen=True)
class PositionalIndex:
    """The stored ``postings`` of ``texts``. Both identify a document by the key ``doc``."""

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index every document. Postings stay in their text's partition and are not shuffled.

        Args:
            vocabulary: The only ``term`` values that will be searched. If they are few enough to
                broadcast, other terms are left out of the index.
        """
        texts = docs.select(document_key().alias("doc"), col("text").cast("string"))
        postings = texts.select(
            "doc", posexplode(tokenize(col("text"))).alias("position", "term")
        )
        if vocabulary is not None:
            folder = scratch_folder(docs.sparkSession, "vocabulary")
            vocabulary = store(vocabulary.select("term").distinct(), folder)
            if fits_broadcast(folder):
                postings = postings.join(broadcast(vocabulary), "term", "left_semi")
        return cls(texts, store(postings))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all exact and proximity matches of the non-empty term arrays in column ``phrase``.

        A phrase matches at an occurrence of its first term if every later term is at most ``slop``
        positions from its position in an exact match.

        Returns:
            ``doc`` and its number of ``doc_terms``, ``phrase``, the position ``start`` of its first
            term, and the largest displacement of a term as ``distance``: 0 for an exact match.
        """
        phrases = phrases.select("phrase").distinct()
        phrases = store(phrases.withColumn("phrase_hash", xxhash64("phrase")))
        candidates = self._intersect(store(self._with_probes(phrases)), slop)
        texts = apply_bloom_filter(self.texts, candidates, ["doc"])
        candidates = lookup(
            candidates, phrases, ["phrase_hash"], spread_by=["doc"], how="inner"
        )
        candidates_by_doc = candidates.groupBy("doc").agg(
            collect_set(struct("phrase", "start")).alias("places")
        )
        df = with_column_evaluated_once(
            texts.join(candidates_by_doc, "doc"), "terms", tokenize(col("text"))
        )
        with_distances = transform(
            "places",
            lambda candidate: candidate.withField(
                "distance", _phrase_distance(candidate, slop)
            ),
        )
        df = df.select(
            "doc", size("terms").alias("doc_terms"), with_distances.alias("places")
        )
        matches = df.select("doc", "doc_terms", inline_outer("places"))
        return matches.filter(col("distance") <= slop)

    def _with_probes(self, phrases: DataFrame) -> DataFrame:
        """Return the ``probes`` of each phrase: its rarest terms in the corpus, with offsets."""
        terms = phrases.select("*", posexplode("phrase").alias("offset", "term"))
        counts = self.postings.groupBy("term").count()
        with_counts = lookup(terms, counts, ["term"], spread_by=["phrase_hash"]).fillna(
            {"count": 0}
        )
        by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        probes = F.slice(by_frequency, 1, _LISTS_TO_INTERSECT).alias("probes")
        return with_counts.groupBy("phrase_hash", "phrase").agg(probes).drop("phrase")

    def _intersect(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Intersect the probes' postings to get candidates: ``doc``, ``phrase_hash``, ``start``."""
        probed_terms = phrases.select(explode("probes.term").alias("term")).distinct()
        postings = store(
            lookup(
                self.postings, probed_terms, ["term"], spread_by=["doc"], how="inner"
            )
        )

        rarest = phrases.withColumn("term", col("probes")[0]["term"])
        candidates = lookup(postings, rarest, ["term"], spread_by=["doc"], how="inner")
        start = col("position") - col("probes")[0]["offset"]
        candidates = candidates.select(
            "doc", "phrase_hash", "probes", start.alias("start")
        )

        # Two terms may be displaced in opposite directions. Position bins bound the range join.
        tolerance, position = 2 * slop, col("position")
        position_bin = explode(
            sequence(_zone(position - tolerance), _zone(position + tolerance))
        )
        binned = postings.select(
            col("doc").alias("listed"), "term", position, position_bin.alias("zone")
        )
        for rank in range(2, _LISTS_TO_INTERSECT + 1):
            probe = element_at("probes", least(lit(rank), size("probes")))
            expected_position = col("start") + probe["offset"]
            join_conditions = [
                col("doc") == col("listed"),
                probe["term"] == col("term"),
                _zone(expected_position) == col("zone"),
                F.abs(position - expected_position) <= tolerance,
            ]
            candidates = candidates.join(binned, join_conditions, "left_semi")
        starts = sequence(col("start") - slop, col("start") + slop)
        return store(
            candidates.select("doc", "phrase_hash", explode(starts).alias("start"))
        )


def _zone(position: Column) -> Column:
    return floor(position / _ZONE_WORDS)


def _phrase_distance(candidate: Column, slop: int) -> Column:
    """Return the largest displacement of a phrase's terms in ``terms``.

    The result is null if the first term does not match, and above ``slop`` if another is missing.
    """

    def displacement(term: Column, offset: Column) -> Column:
        distances = (
            when(get("terms", candidate["start"] + offset + shift) == term, abs(shift))
            for shift in sorted(range(-slop, slop + 1), key=abs)
        )
        return coalesce(*distances, lit(slop + 1))

    first_term_matches = get("terms", candidate["start"]) == candidate["phrase"][0]
    return when(
        first_term_matches, array_max(transform(candidate["phrase"], displacement))
    )
