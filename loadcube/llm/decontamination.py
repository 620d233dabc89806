"""Benchmark decontamination by a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of shingles with their offsets. A text that contains
enough of them must contain some of the rarest, so only that prefix is joined with the corpus.
Length and positional filters prune the candidates, and the rest are verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from loadcube.llm.documents import (
    KEY,
    count_plain_words,
    join_narrow,
    keyed_texts,
    plain_words,
    text_or_empty,
    explode_ngrams,
    exclude_documents,
)
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds that define contamination.

    A window is `window_words` consecutive words of an item, or all of a shorter item. It matches
    where a text has at least the fraction `containment` of its shingles at the same offsets, so 1
    requires an exact match. A text is contaminated if matches cover `min_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    min_percent: int = 5

    def is_met(self) -> Column:
        n_hit = col("n_hit")
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * col("n_words"))


DEFAULT_RULE = ContaminationRule()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and a `contaminated` flag per row.

    `benchmark` has `item_id` and `text`. `spans` are the matches of its windows, and `item_ids` the
    matched items as sorted strings. ASCII case and punctuation are ignored. Null and empty texts
    have no words and match nothing. An item with a null id counts toward `n_hit` but is not listed.
    Duplicate items count once, and duplicate documents get the same result.
    """
    texts = keyed_texts(docs)
    windows = _item_windows(benchmark, rule)
    hits = _find_occurrences(texts, windows, rule)
    item_hits = join_salted(hits, windows.select("window", "item_id"), ["window"])
    items = item_hits.groupBy(*KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = texts.select(
        *KEY, "doc_id", count_plain_words(col("text")).alias("n_words")
    )
    joined = word_counts.join(
        _compute_coverage(hits).drop("n_words"), KEY, "left"
    ).join(items, KEY, "left")
    return joined.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("item_ids", "spans")],
    ).withColumn("contaminated", rule.is_met())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    hits = _find_occurrences(keyed_texts(docs), _item_windows(benchmark, rule), rule)
    return exclude_documents(
        docs, stage(_compute_coverage(hits).filter(rule.is_met()).select(*KEY))
    )


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item's distinct sliding windows, with their `words` and a hash in `window`."""
    item_id = col("item_id").cast("string")
    items = benchmark.select(item_id, plain_words(text_or_empty()).alias("all_words"))
    last_start = greatest(size("all_words") - rule.window_words + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    windows = starts.select(
        "item_id", F.slice("all_words", "start", rule.window_words).alias("words")
    )
    window_hash = unhex(md5(array_join("words", " ")))
    return stage(
        windows.filter(size("words") > 0).withColumn("window", window_hash).distinct()
    )


def _find_occurrences(
    texts: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per `window` match, with the text's key, `n_words`, `start` and `end`."""
    k = least(size("words"), lit(rule.shingle_words))
    n_shingles = size("words") - k + 1
    min_overlap = greatest(ceil(n_shingles * rule.containment - 1e-9), lit(1))
    size_cols = {
        "length": size("words"),
        "k": k,
        "spare": (n_shingles - min_overlap).cast("int"),
    }
    windows = stage(
        item_windows.select("window", "words").distinct().withColumns(size_cols)
    )
    sizes = [row.k for row in windows.select("k").distinct().collect()]

    tokenized = texts.select(*KEY, plain_words(col("text")).alias("words"))
    n_words = size("words").alias("room")
    corpus = explode_ngrams(tokenized, sizes).select(*KEY, "gram", "position", n_words)
    candidates = stage(
        _find_candidates(corpus, _select_prefix_shingles(windows, corpus, sizes))
    )
    return stage(_verify_candidates(texts, candidates, windows))


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, sizes: list[int]
) -> DataFrame:
    """Select the shingles of each window with the lowest corpus frequency.

    A match may miss up to `spare` shingles, so a prefix of `spare + 1` would suffice. One more
    lets the positional filter reject nearly all false positives.
    """
    shingles = explode_ngrams(windows, sizes).filter("gram_size = k")
    occurrences = join_narrow(
        corpus, stage(shingles.select("gram").distinct()), ["gram"]
    )
    shingle_counts = join_salted(
        shingles, stage(occurrences.groupBy("gram").count()), ["gram"], "left"
    )
    entry = struct("count", "gram", col("position").alias("offset"))
    prefix = F.slice(sort_array(collect_list(entry)), 1, col("spare") + 2).alias(
        "prefix"
    )
    prefixes = shingle_counts.groupBy("window", "length", "spare").agg(prefix)
    min_overlap = (size("prefix") - col("spare")).alias("needed")
    return stage(
        prefixes.select("window", "length", min_overlap, inline("prefix")).drop("count")
    )


def _find_candidates(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find the positions where a window fits within a text and enough prefix shingles align."""
    matches = join_narrow(corpus, prefixes, ["gram"])
    aligned = matches.withColumn("start", expr("position - offset"))
    in_bounds = aligned.filter("start >= 0 and start + length <= room")
    match_counts = in_bounds.groupBy(*KEY, "window", "start", "needed").count()
    return match_counts.filter("count >= needed").select(*KEY, "window", "start")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep the candidates whose text span differs from the window in at most `spare` shingles."""
    candidate = struct(
        "window", "start", "length", "k", "spare", col("words").alias("wanted")
    )
    enriched = join_salted(candidates, windows, ["window"])
    candidates_by_text = enriched.groupBy(*KEY).agg(
        collect_list(candidate).alias("claims")
    )
    candidate_texts = join_narrow(
        texts, candidates.select(*KEY).distinct(), KEY, "semi"
    )
    deduped = candidate_texts.dropDuplicates(KEY)
    tokenized = deduped.join(candidates_by_text.hint("merge"), KEY).withColumn(
        "words", plain_words(col("text"))
    )

    def is_match(candidate: Column) -> Column:
        def shingle_differs(offset: Column) -> Column:
            actual = F.slice("words", candidate["start"] + offset, candidate["k"])
            return actual != F.slice(candidate["wanted"], offset, candidate["k"])

        offsets = sequence(lit(1), candidate["length"] - candidate["k"] + 1)
        return size(F.filter(offsets, shingle_differs)) <= candidate["spare"]

    # Verify candidates within the text's row to avoid copying the word array for each of them.
    n_words = size("words").cast("long").alias("n_words")
    verified = tokenized.select(
        *KEY, n_words, F.filter("claims", is_match).alias("claims")
    )
    hits = verified.select(*KEY, "n_words", inline_outer("claims")).dropna(
        subset="start"
    )
    return hits.select(
        *KEY, "n_words", "window", "start", expr("start + length").alias("end")
    )


def _compute_coverage(hits: DataFrame) -> DataFrame:
    """Collect the `spans` of each matched text and count the word positions they cover."""
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    positions = flatten(
        transform("spans", lambda s: sequence(s["start"], s["end"] - 1))
    )
    n_hit = size(array_distinct(positions)).cast("long")
    return hits.groupBy(*KEY, "n_words").agg(spans).withColumn("n_hit", n_hit)
