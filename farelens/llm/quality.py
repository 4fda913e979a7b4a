"""Quality filtering of documents whose character or common-word distributions are outliers for their language."""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from farelens.frames import aggregate, over, project
from farelens.llm.text import WHITESPACE_CHARS, let, texts, total, words
from farelens.operators.joins import join_groups, split_by_keys
from farelens.sources.scratch import keeps_only_result, materialize

# There are two more implicit classes: whitespace, and everything else (such as symbols and control characters).
CHARACTER_CLASSES = {
    "lower_case": ascii_lowercase + r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper_case": r"\p{Lu}\p{Lt}",
    "punctuation": r".,;:\x22\x27\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
    "digit": r"\p{N}",
    "emphasis": "!?",
}
SYMBOLS = "#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Distances are Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.27
    common_words: int = 16
    # Below these sample sizes a histogram or reference profile is unreliable, so its check is skipped.
    min_characters_to_compare: int = 200
    min_words_to_compare: int = 50
    min_reference_documents: int = 10


def jensen_shannon_distance(left: str, right: str) -> str:
    """Return SQL for the Jensen-Shannon distance of two histograms after normalization, or null if either is empty."""
    kl_term = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0)"
    terms = f"zip_with({_normalize_counts(left)}, {_normalize_counts(right)}, (p, q) -> {kl_term.format('p')} + {kl_term.format('q')})"
    return f"if(array_max({left}) > 0 AND array_max({right}) > 0, sqrt(abs({total(terms)}) / 2), NULL)"


@keeps_only_result
def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row against the quality rules.

    Returns ``doc_id``, the counts from ``measure``, ``base_failed``, ``kept``, both distances and ``content_hash``.

    The base rules reject text that is null, too short or mostly repetitive. Other documents are kept unless their
    character-class or common-word histogram is too far from the reference profile for their language. The word
    distance threshold is relaxed to allow for sampling noise at the document's length.

    A reference profile holds each bin's median proportion across the language's distinct texts that pass the base
    rules, making it robust to junk and duplicates. A null ``lang`` is treated as a separate language. Rows are
    evaluated individually, regardless of ID.
    """
    hashed_docs = texts(
        documents,
        "coalesce(string(lang), '') AS lang",
        "xxhash64(string(text), string(lang)) AS content_hash",
    )
    with_vocabulary = join_groups(
        hashed_docs,
        _build_vocabularies(hashed_docs, rules.common_words),
        "lang",
        "documents",
        spread_by="doc_id",
    )
    profiles = project(
        materialize(measure(with_vocabulary, "doc_id", "lang", "content_hash")),
        "*",
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_pct} * n_words",
    )
    with_distances = project(
        join_groups(
            profiles,
            _build_reference_profiles(profiles, rules),
            "lang",
            "documents",
            spread_by="doc_id",
        ),
        "*",
        character_distance=f"if({total('class_counts')} >= {rules.min_characters_to_compare}, "
        f"{jensen_shannon_distance('class_counts', 'class_reference')}, NULL)",
        word_distance=f"if(n_words >= {rules.min_words_to_compare}, "
        f"{jensen_shannon_distance('word_counts', 'word_reference')}, NULL)",
    )
    # A random sample of n words over k + 1 bins diverges by about k / (8 n ln 2) bits; allow twice that.
    sampling_noise = f"try_divide({rules.common_words}, 4 * ln(2) * n_words)"
    is_outlier = (
        f"character_distance > {rules.max_character_distance} "
        f"OR word_distance > sqrt({rules.max_word_distance**2} + {sampling_noise})"
    )
    kept_expr = f"NOT base_failed AND ({is_outlier}) IS NOT TRUE AS kept"
    return project(
        with_distances,
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        kept_expr,
        "character_distance",
        "word_distance",
        "content_hash",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter out the rows rejected by ``judge_documents``, preserving all columns."""
    rejected = judge_documents(documents, rules).filter("NOT kept")
    candidates, unmatched = split_by_keys(documents, rejected, "bigint(doc_id)")
    content_hash = xxhash64(
        candidates["text"].cast("string"), candidates["lang"].cast("string")
    )
    is_rejected = candidates["doc_id"].eqNullSafe(rejected.doc_id) & (
        content_hash == rejected.content_hash
    )
    return unmatched.unionByName(candidates.join(rejected, is_rejected, "left_anti"))


def measure(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the following metrics for each ``text``, computed without a shuffle.

    - ``n_words``, ``word_chars`` (total word length in code points) and ``n_symbols``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated trigrams, including first occurrences.
    - ``class_counts`` and ``word_counts``: histograms over the character classes and the row's ``vocabulary``, each
      with a final bin for everything else.
    """
    # Strip the classes successively, most frequent first, so only the first pass scans the full text.
    remainder_cols = ["text"]
    for class_name, class_chars in CHARACTER_CLASSES.items():
        strip_expr = f"regexp_replace({remainder_cols[-1]}, r'[{WHITESPACE_CHARS}{class_chars}]+', '')"
        documents = documents.selectExpr("*", f"{strip_expr} AS after_{class_name}")
        remainder_cols.append(f"after_{class_name}")
    tokenized = project(
        documents,
        *passthrough_cols,
        "vocabulary",
        characters="length(text)",
        remaining=f"array({', '.join(f'length({column})' for column in remainder_cols[1:])})",
        n_symbols=f"bigint(length({remainder_cols[-1]}) - length(translate({remainder_cols[-1]}, '{SYMBOLS}', '')))",
        words=words("text"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
    )
    with_counts = project(
        tokenized,
        "*",
        word_chars="bigint(length(concat_ws('', words)))",
        common=_vocabulary_counts_expr(),
        marks=_trigram_sort_keys_expr(),
    )
    return project(
        with_counts,
        *passthrough_cols,
        "word_chars",
        "n_symbols",
        n_words="bigint(size(words))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_repeated_words_expr(),
        class_counts="zip_with(array(characters, word_chars) || remaining, array(word_chars) || remaining, "
        "(before, after) -> before - coalesce(after, 0))",
        word_counts=f"array_append(common, size(words) - bigint({total('common')}))",
    )


def _vocabulary_counts_expr() -> str:
    return let(
        "transform(wanted, word -> size(found) - size(array_remove(found, word)))",
        wanted="array_compact(vocabulary)",
        longest="array_max(transform(wanted, word -> octet_length(word)))",
        found="filter(words, word -> octet_length(word) <= longest AND array_contains(wanted, word))",
    )


def _trigram_sort_keys_expr() -> str:
    """Return SQL for sorted trigram keys, packing hash (high bits) and position into a bigint for fast sorting."""
    sort_key = "shiftleft(hashes[place] ^ shiftright(hashes[place + 1], 16) ^ shiftright(third, 32), 32) | place"
    sort_keys = (
        f"transform(slice(hashes, 3, size(hashes)), (third, place) -> {sort_key})"
    )
    return f"sort_array({let(sort_keys, hashes='transform(words, word -> xxhash64(word))')})"


def _repeated_words_expr() -> str:
    """Return SQL counting words in repeated trigrams. Text is compared only where hashes in ``marks`` are equal."""

    def adjacent_duplicates_expr(sorted_array: str, key_template: str) -> str:
        current_key, prev_key, next_key = map(
            key_template.format,
            ("it", f"get({sorted_array}, rank - 1)", f"get({sorted_array}, rank + 1)"),
        )
        return f"filter({sorted_array}, (it, rank) -> {current_key} = {prev_key} OR {current_key} = {next_key})"

    positions = f"transform({adjacent_duplicates_expr('marks', 'shiftright({}, 32)')}, mark -> int(mark & {2**31 - 1}))"
    covered_positions = f"transform({adjacent_duplicates_expr('suspects', '{}.trigram')}, it -> array(it.place, it.place + 1, it.place + 2))"
    trigram = "concat_ws(' ', words[place], words[place + 1], words[place + 2])"
    candidates = f"sort_array(transform({positions}, place -> struct({trigram} AS trigram, place AS place)))"
    return let(
        f"bigint(size(array_distinct(flatten({covered_positions}))))",
        suspects=candidates,
    )


def _normalize_counts(counts: str) -> str:
    return let(
        f"transform({counts}, count -> try_divide(count, whole))", whole=total(counts)
    )


def _build_vocabularies(documents: DataFrame, size: int) -> DataFrame:
    """Return each language's most frequent words. One empty-string sentinel per text provides the document count."""
    occurrences = project(
        documents, "lang", word=f"explode(array_append({words('text')}, ''))"
    )
    counts = aggregate(occurrences, "lang", "word", uses="count(*)")
    ranked = project(
        counts,
        "*",
        rank=f"row_number() {over(['lang'], "word != '', uses DESC, word")}",
    )
    return aggregate(
        ranked.filter(f"rank <= {size + 1}"),
        "lang",
        documents="max(uses) FILTER (WHERE word = '')",
        vocabulary="sort_array(collect_list(nullif(word, '')))",
    )


def _build_reference_profiles(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the median character-class and word proportions for each language.

    Rounding to four decimal places bounds the exact median's aggregation state regardless of corpus size.
    """
    valid_profiles = (
        profiles.filter("NOT base_failed")
        .select("lang", "content_hash", "class_counts", "word_counts")
        .distinct()
    )
    proportions = project(
        valid_profiles,
        "lang",
        classes=_normalize_counts("class_counts"),
        words=_normalize_counts("word_counts"),
    )

    def bin_medians_expr(histogram: str, num_bins: int) -> str:
        medians = ", ".join(
            f"median(rint(1e4 * get({histogram}, {bin_index})))"
            for bin_index in range(num_bins)
        )
        return f"if(count(*) >= {rules.min_reference_documents}, array_compact(array({medians})), NULL)"

    references = aggregate(
        proportions,
        "lang",
        class_reference=bin_medians_expr("classes", len(CHARACTER_CLASSES) + 2),
        word_reference=bin_medians_expr("words", rules.common_words + 1),
    )
    return aggregate(profiles, "lang", documents="count(*)").join(
        references, "lang", "left"
    )
