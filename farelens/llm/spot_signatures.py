"""SpotSigs fingerprinting (Theobald, Siddharth and Paepcke, SIGIR 2008) and near-duplicate clustering.

Stopwords are frequent in prose but rare in menus and advertisements, so the chains of content words that follow them
capture a document's main content rather than its boilerplate.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelens.frames import over, project
from farelens.llm.linking import similarity_classes
from farelens.llm.text import (
    semi_join,
    let,
    literal,
    find_duplicate_keys,
    texts,
    join_duplicate_keys,
)
from farelens.sources.scratch import keeps_only_result, materialize

# Articles, prepositions, conjunctions and auxiliary verbs.
STOPWORDS = {
    "en": "the a an of and to in is are was be that it for on with as by",
    "de": "der die das den dem des ein eine und in von zu mit auf ist sich",
    "fr": "le la les un une des de du et en que est pour dans qui",
    "es": "el la los las un una de del y en que se por con es",
}


@dataclass(frozen=True)
class SpotSignatureSettings:
    """SpotSigs settings. A signature is an anchor plus ``chain_length`` content words at stride ``spot_distance``."""

    anchors: frozenset[str] = frozenset(" ".join(STOPWORDS.values()).split())
    chain_length: int = 3
    spot_distance: int = 1

    def signatures(self, text: str) -> str:
        """Return SQL for the sorted, distinct signature hashes of non-null text, ignoring case and punctuation.

        Chains are truncated at the end of the text. The result is never empty: if there are no anchors, a chain
        starts at every word, and if there are no words, the whole text is hashed as a single signature.
        """
        is_anchor = f"word IN ({', '.join(map(literal, sorted(self.anchors)))})"

        def chain_expr(start: str) -> str:
            offsets = (
                step * self.spot_distance - 1
                for step in range(1, self.chain_length + 1)
            )
            return ", ".join(f"get(content, {start} + {offset})" for offset in offsets)

        # An anchor's position minus the number of preceding anchors is the index of the next word in ``content``.
        chains = (
            "CASE WHEN size(spots) > 0 "
            f"THEN transform(spots, (spot, rank) -> xxhash64(words[spot], {chain_expr('spot - rank')})) "
            f"WHEN size(words) > 0 THEN transform(words, (word, place) -> xxhash64(word, {chain_expr('place + 1')})) "
            f"ELSE array(xxhash64({text})) END"
        )
        hashes = let(
            chains,
            words=rf"regexp_extract_all(lower({text}), r'[a-z\p{{L}}\p{{M}}\p{{N}}]+', 0)",
            spots=f"array_remove(transform(words, (word, place) -> if({is_anchor}, place, -1)), -1)",
            content=f"filter(words, word -> NOT {is_anchor})",
        )
        return f"sort_array(array_distinct({hashes}))"


def fingerprint(signatures: str) -> str:
    """Return SQL for the hex digest of a signature set. Equal sets have equal digests."""
    return f"md5(string({signatures}))"


def jaccard_similarity(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two signature sets."""
    return f"(size({left}) + size({right})) / size(array_union({left}, {right})) - 1"


def fingerprint_documents(
    documents: DataFrame, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and ``fingerprint`` for each row."""
    with_signatures = project(
        texts(documents), "doc_id", signatures=settings.signatures("text")
    )
    return project(with_signatures, "*", fingerprint=fingerprint("signatures"))


@keeps_only_result
def matching_classes(fingerprints: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Cluster near-duplicates in the materialized output of ``fingerprint_documents``.

    Returns each row's ``doc_id`` and ``class_id``, the minimum ID in its connected component.

    Documents match if their signatures have a Jaccard similarity of at least ``threshold_pct`` percent. There are no
    false negatives. Empty texts match each other. Rows with a null ID get a null ``class_id``; rows with the same ID
    get the same one.
    """
    signature_sets = project(
        fingerprints,
        id="doc_id",
        digest="fingerprint",
        elements="signatures",
        size="size(signatures)",
    )
    clusters = similarity_classes(
        signature_sets.filter("id IS NOT NULL"),
        lambda distinct_sets: _build_inverted_index(distinct_sets, threshold_pct),
        lambda ids: semi_join(signature_sets.select("id", "elements"), ids, "id"),
        threshold_pct,
    )
    return project(
        signature_sets.join(clusters, "id", "left"),
        doc_id="id",
        class_id="coalesce(class_id, id)",
    )


def _build_inverted_index(signature_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index with length and prefix filtering, neither of which drops a match.

    Matching sets are close enough in size to fall in the same or adjacent length partitions. With signatures ordered
    rarest first, they must also share a signature within a prefix whose length is determined by the threshold.
    """
    postings = project(signature_sets, "id", "size", signature="explode(elements)")
    shared_postings = join_duplicate_keys(
        postings,
        find_duplicate_keys(postings, "signature"),
        "signature",
        spread_by="id",
    )
    ranked = project(
        shared_postings,
        "*",
        remaining=f"dense_rank() {over(['id'], 'occurrences DESC, signature DESC')}",
    )
    length_partition = f"floor(ln(size) / {math.log(100.5 / threshold_pct)}D)"
    buckets = f"explode(array(xxhash64(signature, {length_partition}), xxhash64(signature, {length_partition} + 1)))"
    return materialize(
        project(
            ranked.filter(f"100L * remaining >= {threshold_pct}L * size"),
            "id",
            bucket=buckets,
        )
    )
