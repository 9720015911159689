"""A positional inverted index, with exact phrase and proximity search.

The index is a table of postings: term, document and position. A phrase is looked up through its
rarest terms. Their lists are shifted by the terms' offsets in the phrase and intersected, which
leaves very few starts. Those are then confirmed on the words themselves, so the long lists of
common words are never joined, and terms and documents can be stored as short hashes.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
Everything is done with built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.llm.expressions import ascii_lower, let, row_key, text_or_empty
from listwright.llm.staging import store
from listwright.operators.joins import skew_lookup_join
from listwright.operators.sparse_joins import apply_bloom_filter

_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def words(text: Column) -> Column:
    """The words of a text, as they are indexed."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("bigint")


@dataclass(frozen=True)
class PhraseIndex:
    """The ``postings`` (term, doc, position) of all words of ``docs``."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index every word. Each task writes a segment of its own, sorted by term.

        To keep the index, name a new folder, and later pass what it holds as ``postings``.
        """
        # The outer form keeps the optimizer from splitting each text again to test it for words.
        tokens = docs.select(
            _doc_hash().alias("doc"), text_or_empty().alias("text")
        ).select(
            "doc", F.posexplode_outer(words(F.col("text"))).alias("position", "word")
        )
        postings = tokens.dropna().select(
            F.hash("word").alias("term"), "doc", "position"
        )
        return cls(docs, store(postings.sortWithinPartitions("term"), path))

    def search(
        self, phrases: DataFrame, slop: int = 0, probe_terms: int = 2
    ) -> DataFrame:
        """Every occurrence of the ``words`` arrays of ``phrases``.

        The words must come in order, with at most ``slop`` other words among them in all; 0 asks
        for the exact phrase. A row has the document's ``key`` and ``doc_id``, the ``words``, and
        the positions ``start`` and ``stop`` (exclusive) of the shortest match from that start.
        Empty phrases match nothing, and repeated ones count once. ``probe_terms`` lists are
        intersected for each phrase, which changes the cost but not the result.
        """
        if slop < 0 or probe_terms < 1:
            raise ValueError(
                "slop must not be negative, and one term at least must be probed"
            )
        distinct = phrases.select("words").filter(F.size("words") > 0).distinct()
        plans = store(self._rarest_terms(distinct, probe_terms))
        starts = store(self._intersect(plans, slop, probe_terms))

        spelled = skew_lookup_join(
            starts, plans.select("phrase", "words"), "phrase", "inner"
        )
        claimed = F.collect_set(F.struct("words", "start"))
        claims = spelled.groupBy("doc").agg(claimed.alias("claims"))
        texts = self.docs.select(
            _doc_hash().alias("doc"), row_key().alias("key"), "text"
        )
        checked = let(
            words(text_or_empty()),
            lambda text: F.transform(
                "claims",
                lambda claim: claim.withField(
                    "stop", _shortest_match_end(text, claim, slop)
                ),
            ),
        )
        return (
            apply_bloom_filter(texts, starts, "doc")
            .join(claims, "doc")
            .select("key", "key.doc_id", F.inline_outer(checked))
            .filter(F.col("stop").isNotNull())
        )

    def _rarest_terms(self, phrases: DataFrame, probe_terms: int) -> DataFrame:
        """Each phrase with its ``probes``: terms and their offsets, the shortest list first."""
        terms = phrases.select("words", F.posexplode("words").alias("offset", "word"))
        terms = terms.withColumn("term", F.hash("word"))
        lengths = store(
            apply_bloom_filter(self.postings, terms, "term").groupBy("term").count()
        )
        probe = F.struct(
            F.coalesce("count", F.lit(0)).alias("length"), "term", "offset"
        )
        rarest = F.slice(F.sort_array(F.collect_list(probe)), 1, probe_terms)
        plans = (
            terms.join(lengths, "term", "left")
            .groupBy("words")
            .agg(rarest.alias("probes"))
        )
        return plans.filter("probes[0].length > 0").withColumn(
            "phrase", F.xxhash64("words")
        )

    def _intersect(self, plans: DataFrame, slop: int, probe_terms: int) -> DataFrame:
        """The (phrase, doc, start) at which every probe of the phrase is in reach."""

        def shifted(probe: Column) -> DataFrame:
            """A probe's postings, at each position that they would have without any gaps."""
            listed = apply_bloom_filter(
                self.postings, plans.select(probe["term"].alias("term")), "term"
            )
            gapless = F.sequence(F.col("position") - slop, F.col("position"))
            return listed.withColumn("position", F.explode(gapless)) if slop else listed

        rarest = F.col("probes")[0]
        asked = plans.select("phrase", "probes", rarest["term"].alias("term"))
        hits = skew_lookup_join(shifted(rarest), asked, "term", "inner")
        starts = hits.withColumn("start", F.col("position") - rarest["offset"]).filter(
            "start >= 0"
        )
        for place in range(1, probe_terms):
            probe = F.coalesce(F.get("probes", place), rarest)
            due = {"term": probe["term"], "position": F.col("start") + probe["offset"]}
            starts = starts.withColumns(due).join(
                shifted(probe), ["doc", *due], "left_semi"
            )
        return starts.select("phrase", "doc", "start")


def _doc_hash() -> Column:
    return F.xxhash64(row_key())


def _shortest_match_end(text: Column, claim: Column, slop: int) -> Column:
    """Where the shortest match of a phrase from a given start ends, or null if there is none."""
    phrase, start = claim["words"], claim["start"]
    reach = F.slice(text, start + 1, F.size(phrase) + slop)

    def read(state: Column, word: Column) -> Column:
        awaited = F.get(phrase, state["matched"])
        matched = state["matched"] + word.eqNullSafe(awaited).cast("int")
        stop = state["stop"] + awaited.isNotNull().cast("int")
        return F.struct(matched.alias("matched"), stop.alias("stop"))

    def if_complete(state: Column) -> Column:
        begins_here = F.get(text, start) == phrase[0]
        return F.when(begins_here & (state["matched"] == F.size(phrase)), state["stop"])

    nothing_read = F.struct(F.lit(0).alias("matched"), start.alias("stop"))
    return F.aggregate(reach, nothing_read, read, if_complete)
